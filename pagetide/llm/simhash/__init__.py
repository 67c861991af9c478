"""SimHash fingerprinting, Hamming-distance search and near-duplicate removal."""
