"""A compact star schema for dashboards: a profile dimension and a fact table of counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import InvalidKeyError
from tallyhouse.functions.answers import HEADLINE_COUNTS, headline_counts
from tallyhouse.functions.shapes import pack_text_columns
from tallyhouse.operators.counts import count_by_table
from tallyhouse.questionnaire import PARTITION, PROFILE
from tallyhouse.sinks.tree import write_batch
from tallyhouse.sources.tree import read_dataset
from tallyhouse.workspace import materialise


@dataclass(frozen=True)
class StarSchema:
    """The published dimension and fact tables, with ``profile_id`` as the only join key."""

    profiles: DataFrame
    facts: DataFrame

    def joined(self) -> DataFrame:
        joined_df = self.facts.join(self.profiles, "profile_id")
        return joined_df.select(*PARTITION, "profile_id", *PROFILE, *HEADLINE_COUNTS)

    def check(self) -> None:
        """Raise ``InvalidKeyError`` unless every fact row matches exactly one profile."""
        tables = {"n_profiles": self.profiles, "n_facts": self.facts}
        violation = (
            count_by_table(tables, ["profile_id"])
            .filter(F.col("n_profiles") != 1)
            .first()
        )
        if violation is not None:
            raise InvalidKeyError(
                f"facts without exactly one profile: {violation.asDict()}"
            )


def publish_star_schema(
    curated: DataFrame, target: str, batch: str = "all"
) -> StarSchema:
    """Write ``target/profiles`` and ``target/facts``, and validate referential integrity.

    The surrogate key is a hash of the profile's values, so it is stable across runs and can be
    added to the facts without a join. The validation detects hash collisions.
    """
    profile_id = F.xxhash64(pack_text_columns(PROFILE))
    counts = curated.groupBy(*PARTITION, *PROFILE).agg(*headline_counts())
    keyed_counts = materialise(counts.withColumn("profile_id", profile_id))

    def publish_table(df: DataFrame, name: str) -> DataFrame:
        return read_dataset(
            df.sparkSession, write_batch(df, f"{target}/{name}", batch), df.schema
        )

    star = StarSchema(
        profiles=publish_table(
            keyed_counts.select("profile_id", *PROFILE).distinct(), "profiles"
        ),
        facts=publish_table(
            keyed_counts.select(*PARTITION, "profile_id", *HEADLINE_COUNTS), "facts"
        ),
    )
    star.check()
    return star
