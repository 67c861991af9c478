"""A small edge-case dataset designed to maximize collisions.

Values are sampled from short lists to produce duplicate keys and tied timestamps. Timestamps cluster around
the boundaries of the example requests. The data is skewed: one domain, one user and one page each account for
at least a third of the rows. All data is synthetic, including the corrupted messages.
"""

import random
from datetime import timedelta, timezone

from tests.builders import as_json, at, make_event, make_record

_DOMAINS = [
    "media.lorevane.example",
    "MEDIA.lorevane.example",
    "a.example",
    "a.example ",
    "é.example",
    '"\\',
    "",
    "😀",
]
_USER_IDS = ["7001", "07001", "10", "9", "4294967296", *map(str, range(20, 45))]
_NAMES = ["Bot", "bot", "Ada", "Ａｄａ", "😀", "", "O'Neil"]
_TITLES = [
    "Main_page",
    "main_page",
    "é",
    "é",
    'A_"quote"',
    "back\\slash",
    "tab\tstop",
    "",
    "😀",
    "￮",
]
_PAGE_IDS = ["4242", "04242", "99999999999", "x1", "", *map(str, range(1, 40))]
_BOUNDARY_TIMES = [
    at(9, "12:32"),
    at(9, "18:32"),
    at(9, "12:00"),
    at(9, "18:00"),
    at(9),
    at(8),
    at(7),
    at(6, "12:00"),
    at(6),
    at(5),
    at(3, "23:59:59"),
]
_TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (
        0,
        -0.001,
        0.001,
        59,
        60,
        299,
        300,
        1799,
        1800,
        -1800,
        3600,
        3600.001,
        7201,
    )
]
_INVALID_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"[]",
    b"7",
    b'"text"',
    b'{"domain":',
    b"oops",
    b'{"a":"\xff"}',
    b"{} {}",
]
_NON_EVENT_LINES = [
    "",
    ":ok",
    "event: message",
    "id: 1",
    "data:{}",
    " data: 1",
    "DATA: 1",
    "data: ",
    "data: {",
    "data: 7",
]
_EMPTY_PAYLOAD_LINES = [
    "data: null",
    "data:  { }",
    "data: 0.0",
    "data: false",
    'data: ""',
    "data: []",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    created_page_keys = rng.times_over(
        400, lambda: (rng.hot(_DOMAINS), rng.hot(_PAGE_IDS), rng.time())
    )
    user_page_keys = rng.times_over(
        400, lambda: (rng.hot(_USER_IDS), rng.hot(_PAGE_IDS), rng.time())
    )
    domain_page_keys = rng.times_over(
        400, lambda: (rng.hot(_DOMAINS), rng.choice(_PAGE_IDS))
    )
    return {
        "created_pages": [
            (*key, rng.flag()) for key in dict.fromkeys(created_page_keys)
        ],
        "for_user": [
            (*key, rng.name_of(key[0]), rng.title())
            for key in dict.fromkeys(user_page_keys)
        ],
        "domain_pages": [
            (*key, rng.maybe(rng.hot(_USER_IDS)), rng.title(), rng.maybe(rng.time()))
            for key in dict.fromkeys(domain_page_keys)
        ],
        "input_topic": rng.topic(rng.with_copies(rng.times_over(200, rng.raw_event))),
        "processed_topic": rng.topic(
            rng.with_copies(rng.times_over(600, lambda: make_record(**rng.fields())))
        ),
        "feed_lines": rng.feed(),
        "page_events": rng.with_copies([rng.page_event(index) for index in range(300)]),
        "lookup_requests": [rng.lookup(request_id) for request_id in range(120)],
        "range_requests": [
            (request_id, rng.maybe(rng.time()), rng.maybe(rng.time()))
            for request_id in range(25)
        ]
        + [
            (25, at(5), at(5)),
            (26, at(5), at(8)),
            (27, at(5), at(8)),
            (28, at(1).replace(1900), at(1).replace(2200)),
        ],
    }


class _RandomRowGenerator(random.Random):
    def times_over(self, count, factory):
        return [factory() for _ in range(count)]

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def hot(self, values):
        return values[0] if self.random() < 0.36 else self.choice(values)

    def with_copies(self, values):
        with_duplicates = values + self.times_over(
            len(values) // 2, lambda: self.hot(values)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def flag(self):
        return self.choice([False, False, True, None])

    def title(self):
        return self.maybe(self.hot(_TITLES))

    def name_of(self, user_id):
        """Return the user's own name, or occasionally the next ID's (linking the two users), a shared name or None."""
        numeric_id = int(user_id)
        names = [
            f"user{numeric_id}",
            f"user{numeric_id + 1}",
            self.hot(_NAMES) if numeric_id % 3 == 2 else None,
        ]
        return self.choices(names, [12, 1, 3])[0]

    def time(self):
        return self.hot(_BOUNDARY_TIMES) + self.choice(_TIME_OFFSETS)

    def time_text(self):
        timestamp = self.time()
        variants = [
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.astimezone(
                timezone(timedelta(hours=-9, minutes=-30))
            ).isoformat(),
            timestamp.replace(tzinfo=None).isoformat(" "),
            (timestamp + timedelta(microseconds=999)).isoformat(),
            "2025-02-30T12:00:00Z",
            "soon",
        ]
        return self.choices(variants, [20, 4, 4, 4, 1, 1])[0]

    def number_or_text(self, text):
        return int(text) if text.isdigit() and self.random() < 0.9 else text

    def fields(self):
        user_id = self.hot(_USER_IDS + ["50", "51", "52"])
        return {
            "domain": self.maybe(self.hot(_DOMAINS + ["new.example"])),
            "created_at": self.maybe(self.time_text()),
            "page_id": self.maybe(
                self.number_or_text(self.hot(_PAGE_IDS + ["60", "61"]))
            ),
            "page_title": self.choice([self.title()] * 9 + [1984]),
            "user_is_bot": self.choice([self.flag()] * 9 + ["true", "yes"]),
            "user_id": self.maybe(self.number_or_text(user_id)),
            "user_text": self.name_of(user_id),
        }

    def raw_event(self):
        event = make_event(**self.fields())
        event["meta"] |= {
            "id": self.maybe(f"event-{self.randrange(150)}"),
            "topic": self.hot(["east", "west", 7]),
            "partition": self.hot([0, 1, "2"]),
            "offset": self.choice(
                [
                    self.randrange(-5, 80),
                    self.randrange(80),
                    2**40 + self.randrange(3),
                    None,
                ]
            ),
        }
        extras = [
            {},
            {"performer": None},
            {
                "rev_len": "12",
                "rev_id": 2**40,
                "$schema": "/page/1",
                "rev_slots": {"main": {"rev_slot_size": 3}},
            },
            {
                "tags": [{"hidden": 1}],
                "Extra": {"deep": {"deeper": {"deepest": None}}, "empty": {}},
            },
        ]
        return event | self.hot(extras)

    def topic(self, documents):
        payloads = [
            as_json(document).encode() for document in documents
        ] + _INVALID_PAYLOADS * 2
        self.shuffle(payloads)
        return [
            (self.time(), index % 3, index // 3, payload)
            for index, payload in enumerate(payloads)
        ]

    def feed(self):
        events = self.with_copies(
            [f"data: {as_json(self.raw_event())}" for _ in range(200)]
        )
        lines = (
            events + (_NON_EVENT_LINES + _EMPTY_PAYLOAD_LINES) * 2 + [events[0][:40]]
        )
        self.shuffle(lines)
        return [
            (index * 3, self.hot(range(5)), self.time(), line)
            for index, line in enumerate(lines)
        ]

    def page_event(self, index):
        def random_title():
            return self.hot([f"Page {page_no}" for page_no in range(25)])

        created_at = self.time()
        user_id = self.hot(_USER_IDS)
        account_age = timedelta(
            days=self.choice([-1, 0, 1, 30, 365]), microseconds=self.choice([-1, 0])
        )
        comments = [
            f"Sent to [[{random_title()}]]",
            f"[[{random_title()}]] or [[{random_title()}]]",
            f"]]\n[[{random_title()}]]",
            "[[open",
            "[[]]",
        ]
        performer = {
            "user_text": self.name_of(user_id),
            "user_groups": self.choice(
                [None, [], [None], ["*", "user"], ["bot", "bot", None, "*"]]
            ),
            "user_is_bot": self.flag(),
            "user_id": self.maybe(int(user_id)),
            "user_registration_dt": self.maybe(created_at - account_age),
            "user_edit_count": self.choice([None, -1, 0, 12, 2**31 - 1]),
        }
        return {
            "event_id": f"event-{index}",
            "domain": self.maybe(self.hot(_DOMAINS[:3])),
            "created_at": self.maybe(created_at),
            "page_id": self.maybe(self.hot([7, -1, 2**40, *range(30)])),
            "page_title": self.maybe(random_title().replace(" ", "_")),
            "page_namespace": self.maybe(self.hot([0, 1])),
            "page_is_redirect": self.choice([True] * 6 + [False, None]),
            "rev_len": self.choice([None, 0, 2**31 - 1, self.randrange(5000)]),
            "rev_minor_edit": self.flag(),
            "rev_content_model": self.maybe(self.hot(["text", "json"])),
            "rev_comment": self.maybe(self.choices(comments, [20, 3, 3, 1, 1])[0]),
            "performer": self.maybe(performer),
        }

    def lookup(self, request_id):
        column, values = self.choice(
            [("domain", _DOMAINS), ("user_id", _USER_IDS), ("page_id", _PAGE_IDS)]
        )
        return (
            request_id,
            self.time(),
            column,
            self.hot(values + ["unknown", "' OR ''='", "new.example"] * 3),
        )
