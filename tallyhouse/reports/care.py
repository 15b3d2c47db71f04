"""Reports on the co-occurrence of symptoms, care and benefits among respondents."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.answers import (
    any_yes,
    count_where,
    count_yes,
    is_no,
    is_symptomatic,
    is_valid,
    is_yes,
    yes_rate,
)
from tallyhouse.functions.shapes import (
    all_of,
    explode_rows,
    first_matching_case,
    share_within,
)
from tallyhouse.operators.counts import count_by
from tallyhouse.questionnaire import (
    ADMITTED,
    AGE_BAND,
    AREA,
    BENEFITS,
    EDUCATION,
    PERIOD,
    PRIVATE_HOSPITAL,
    PUBLIC_HOSPITAL,
    SEDATED,
    SEX,
    SOUGHT_CARE,
    STATE,
    SYMPTOMS,
)


def build_care_funnel(
    curated: DataFrame, by: Sequence[str] = (AGE_BAND, SEX)
) -> DataFrame:
    """Count respondents at each funnel ``stage``: all, symptomatic, sought care, in hospital,
    admitted and sedated. Respondents who drop out at one stage are excluded from later stages.
    """
    stage_conditions = [
        F.lit(True),
        is_symptomatic(),
        is_yes(SOUGHT_CARE),
        any_yes([PUBLIC_HOSPITAL, PRIVATE_HOSPITAL]),
        is_yes(ADMITTED),
        is_yes(SEDATED),
    ]
    counts = [
        count_where(reached) for reached in accumulate(stage_conditions, operator.and_)
    ]
    return curated.groupBy(*by).agg(
        explode_rows(
            {"stage": stage, "n": n, "conversion": F.try_divide(n, n_previous)}
            for stage, (n, n_previous) in enumerate(
                zip(counts, [F.lit(0), *counts]), start=1
            )
        )
    )


def summarize_by_hospital_sector(
    curated: DataFrame, by: Sequence[str] = (STATE, AREA)
) -> DataFrame:
    """Count respondents who sought care by hospital sector, with their admission rate."""
    sectors = {
        "both": is_yes(PUBLIC_HOSPITAL) & is_yes(PRIVATE_HOSPITAL),
        "public": is_yes(PUBLIC_HOSPITAL) & is_no(PRIVATE_HOSPITAL),
        "private": is_no(PUBLIC_HOSPITAL) & is_yes(PRIVATE_HOSPITAL),
        "neither": is_no(PUBLIC_HOSPITAL) & is_no(PRIVATE_HOSPITAL),
    }
    sector = first_matching_case(sectors, "unknown").alias("sector")
    counts = (
        curated.filter(is_yes(SOUGHT_CARE))
        .groupBy(*by, sector)
        .agg(
            F.count("*").alias("n"),
            count_yes(ADMITTED).alias("n_admitted"),
            yes_rate(ADMITTED).alias("admitted_rate"),
        )
    )
    share = share_within("n", by).alias("share")
    return counts.select(*by, "sector", "n", share, "n_admitted", "admitted_rate")


def summarize_symptom_patterns(curated: DataFrame) -> DataFrame:
    """Compute counts, care and admission rates per symptom ``pattern`` (S=yes, N=no, ?=other)."""
    letters = [
        first_matching_case({"N": is_no(name), "S": is_yes(name)}, "?")
        for name in SYMPTOMS
    ]
    counts = curated.groupBy(F.concat(*letters).alias("pattern")).agg(
        F.count("*").alias("n"),
        yes_rate(SOUGHT_CARE).alias("care_rate"),
        yes_rate(ADMITTED).alias("admitted_rate"),
    )
    share = share_within("n", [])
    return counts.select(
        "pattern", "n", share.alias("share"), "care_rate", "admitted_rate"
    )


def count_benefit_combinations(
    curated: DataFrame, by: Sequence[str] = (*PERIOD, EDUCATION)
) -> DataFrame:
    """Count respondents by benefit combination; ``unknown`` unless all three answers are valid."""
    received = F.concat_ws("+", *[F.when(is_yes(name), name) for name in BENEFITS])
    special_cases = {
        "unknown": ~all_of(map(is_valid, BENEFITS)),
        "none": ~any_yes(BENEFITS),
    }
    labelled = curated.withColumn(
        "benefits", first_matching_case(special_cases, received)
    )
    return count_by(labelled, [*by, "benefits"]).withColumn(
        "share", share_within("n", by)
    )
