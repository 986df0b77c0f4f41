"""DataFrame operators: audited and plain replays, key numbering, running scans and hot-key lookups."""
