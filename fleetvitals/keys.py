"""Composite key columns.

Names, ids and addresses are not unique across sites, snapshots and instances, so every join,
aggregation and window includes one of these keys.
"""

# Identifies one collection run at a site. The snapshot is its date as YYYYMMDD.
BUNDLE_KEY = ["site", "snapshot"]
# Identify a server, a database, a database instance and an alert log within one bundle.
SERVER_KEY = [*BUNDLE_KEY, "server"]
CAPTURE_KEY = [*BUNDLE_KEY, "db_name"]
INSTANCE_KEY = [*CAPTURE_KEY, "inst_id"]
LOG_KEY = [*BUNDLE_KEY, "instance_name"]
# Identifies a database across all snapshots.
DATABASE_KEY = ["site", "db_name"]
