"""The table store (snapshots, appends, merges by key, routed writes), exports and database writes."""
