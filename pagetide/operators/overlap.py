"""Pairwise set intersection counts."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.schemas import LONG, struct_of

_BLOCK_SIZE = 256


def count_shared_members(
    memberships: DataFrame,
    member_col: str,
    group_col: str,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Count the ``shared`` members of each overlapping pair of groups ``group_a`` < ``group_b``.

    ``memberships`` must be distinct and non-null. The counts are the product of the member-by-group
    incidence matrix with its transpose. Each task multiplies its members in fixed-size blocks and
    Spark sums the partial results, so pairs are never enumerated per member and group size does not
    matter. Members with identical group sets are collapsed into one weighted row.
    """

    def build_incidence_matrix(coords, row_indices):
        """Build one column block of the incidence matrix for the given rows."""
        selected_coords = coords[np.isin(coords[:, 0], row_indices)]
        matrix = np.zeros((len(row_indices), block_size))
        matrix[
            np.searchsorted(row_indices, selected_coords[:, 0]), selected_coords[:, 1]
        ] = 1
        return matrix

    def multiply_blocks(batch):
        flat_groups = batch["groups"].flatten()
        weights = batch["members"].to_numpy()
        group_keys = flat_groups.unique().sort()
        block_ids, col_indices = np.divmod(
            pc.index_in(flat_groups, group_keys).to_numpy(), block_size
        )
        coords = np.column_stack([batch["groups"].value_parent_indices(), col_indices])
        blocks = [
            (block_id * block_size, coords[block_ids == block_id])
            for block_id in np.unique(block_ids)
        ]
        for (left_start, left), (
            right_start,
            right,
        ) in itertools.combinations_with_replacement(blocks, 2):
            shared_rows = np.intersect1d(left[:, 0], right[:, 0])
            product = (
                build_incidence_matrix(left, shared_rows).T * weights[shared_rows]
            ) @ build_incidence_matrix(right, shared_rows)
            a, b = np.nonzero(
                np.triu(product, 1) if left_start == right_start else product
            )
            pairs = {
                "group_a": group_keys.take(left_start + a),
                "group_b": group_keys.take(right_start + b),
            }
            yield pa.record_batch({**pairs, "shared": product[a, b].astype(np.int64)})

    def compute_partial_products(batches):
        for batch in batches:
            yield from multiply_blocks(batch)

    group_type = memberships.schema[group_col].dataType
    return (
        memberships.groupBy(member_col)
        .agg(F.sort_array(F.collect_list(group_col)).alias("groups"))
        .filter(F.size("groups") > 1)
        .groupBy("groups")
        .agg(F.count("*").alias("members"))
        .mapInArrow(
            compute_partial_products,
            struct_of(group_a=group_type, group_b=group_type, shared=LONG),
        )
        .groupBy("group_a", "group_b")
        .agg(F.sum("shared").alias("shared"))
    )
