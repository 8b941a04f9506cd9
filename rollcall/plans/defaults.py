"""Default arguments of the scheduled jobs.

Every job takes these as keyword arguments; the defaults make a plain
``job(spark, root)`` call deterministic, which scheduled reruns need.
"""

# The reporting moment used when a job is not given ``as_of``.
DEFAULT_AS_OF = "2025-05-15 12:00:00"

# Public base URL that repaired file URLs point at.
DEFAULT_BASE_URL = "https://attend.campus.example.test"

# Centre of the radius search (degrees) and its radius in km.
DEFAULT_CENTRE = (15.35, 75.14)
DEFAULT_RADIUS_KM = 1.0
