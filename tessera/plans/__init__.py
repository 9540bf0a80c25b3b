"""End-to-end jobs: channel value, post exploration and the boosted-tree classifier."""
