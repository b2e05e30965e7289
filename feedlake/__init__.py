"""feedlake: a Spark warehouse for two story feeds (HN and Dev.to).

Raw API responses land as envelopes; the library validates them, appends them
to a Bronze log, normalises them into keyed Silver tables, builds a Gold star
schema, answers the analytics questions, runs the daily quality gate and
builds the daily report. Every step is a DataFrame function, so Catalyst plans
the whole job and the work stays on the executors.
"""

__all__ = ["session"]
