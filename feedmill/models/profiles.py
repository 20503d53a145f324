"""Actor profiles: usage counts per actor and subject."""

from pyspark.sql import DataFrame

from feedmill.operators.joins import lookup
from feedmill.storage import materialize


def build_profiles(uses: DataFrame, subjects: DataFrame) -> DataFrame:
    """Materialize the usage ``count`` per non-null ``actor`` and known ``subject``."""
    counts = uses.dropna(subset="actor").groupBy("actor", "subject").count()
    matched_counts = lookup(
        counts, subjects.select("subject"), "subject", how="semi", costly=True
    )
    return materialize(matched_counts.select("actor", "subject", "count"), "profiles")
