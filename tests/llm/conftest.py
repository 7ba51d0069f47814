from hypothesis import HealthCheck, settings

# These property tests check correctness, so disable timing checks that could fail under Spark load.
settings.register_profile(
    "corpus",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
