"""Configure Hypothesis to use deterministic examples and no deadline, so slow machines do not cause failures."""

from hypothesis import settings

settings.register_profile("repeatable", derandomize=True, deadline=None, database=None)
settings.load_profile("repeatable")
