"""Jobs: each reads the warehouse tables from a folder, runs operators and
returns a DataFrame (and, for loads and builds, writes tables).

Every job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
so it can be run by name from a scheduler or the command line.
"""

# The cut-off of the loaded Silver state that the jobs describe by default:
# the end of the last complete load.
DEFAULT_AS_OF = "2026-04-01 00:00:00"
DEFAULT_REPORT_TZ = "Asia/Yangon"
