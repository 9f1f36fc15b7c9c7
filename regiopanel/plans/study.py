"""The state-by-year study: prevalence, its pairings and the panel.

*Prevalence* is the unweighted mean of the survey estimate over fact rows of
the any-disability stratum, pooling every indicator, response and second
stratum (kept as the study defines it, though statistically crude). The
condition sits inside the aggregate, so a location with no such row is kept
with NULL.

Every prevalence result here rolls up from one aggregate of the survey,
``state_year_sums``: (sum, count) of the estimate per (year, location code,
location name). That aggregate is the only pass over the large table; each
map task combines its rows before the shuffle, and everything after it
(pooled means, yearly means, the pairings with education, income and health)
works on a few hundred rows. Jobs with several branches over it checkpoint
it once (``shared_sums``), because Catalyst pushes each branch's own filters
below the aggregate and the branches would otherwise each scan the survey.

Names are compared as exact text throughout: no trimming, case folding or
Unicode normalisation, so a name spelled with a trailing space or upper-cased
is its own location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.functions import clamp, round_half_away
from regiopanel.operators import aggregate, clean, stats
from regiopanel.plans import health as health_plan
from regiopanel.plans import survey as survey_plan
from regiopanel.sources import payloads, workspace

MEASURES = ("pct_no_doctor", "avg_median_income", "education_rate", "disability_prevalence")
PANEL_COLUMNS = ("year", "state_name", "state", *MEASURES)
REGION_STRATUM = "Region"


# -- the one pass over the survey ------------------------------------------
def state_year_sums(survey: DataFrame) -> DataFrame:
    """(sum, count) of prevalence estimates per (year, state code, state name).

    Columns ``year, state, state_name, v_sum, v_n``; groups with NULL year are kept.
    """
    facts = survey_plan.fact_rows(survey)
    return aggregate.conditional_sums(
        facts,
        [
            F.col("Year").alias("year"),
            F.col("LocationAbbr").alias("state"),
            F.col("LocationDesc").alias("state_name"),
        ],
        F.col("data_value"),
        survey_plan.any_disability(),
    )


def stored_sums(facts: DataFrame) -> DataFrame:
    """``state_year_sums`` read from the stored fact table.

    The table keeps estimates as 32-bit floats. Their shortest decimal text is the published estimate, so
    reading that gives the same means as the extract itself.
    """
    return aggregate.conditional_sums(
        facts,
        ["year", "state", "state_name"],
        F.col("data_value").cast("string").cast("double"),
        survey_plan.any_disability("strat_category1", "strat_value1"),
    )


def shared_sums(survey: DataFrame) -> DataFrame:
    """``state_year_sums`` computed once and checkpointed to the shared folder.

    Jobs with several branches over the sums (the panel, the correlations,
    the coverage report) use this. Without it each branch would scan the
    survey again: Catalyst pushes every branch's own filters (non-null join
    keys, the education years) below the aggregate, so the branches stop
    being identical and their exchanges are not reused. The checkpoint holds
    one row per (year, location) and also cuts the lineage, so a lost
    executor never sends the job back to the survey.
    """
    workspace.checkpoint_root(survey.sparkSession)
    return state_year_sums(survey).checkpoint(eager=True)


def prevalence_by_state(sums: DataFrame) -> DataFrame:
    """Prevalence per (state code, state name), all years pooled (NULL years included)."""
    return (
        sums.groupBy("state", "state_name")
        .agg(F.sum("v_sum").alias("v_sum"), F.sum("v_n").alias("v_n"))
        .select("state", "state_name", aggregate.mean_from_sums().alias("disability_prevalence"))
    )


def prevalence_by_state_year(sums: DataFrame) -> DataFrame:
    """Prevalence per (year, state code, state name); NULL years form their own groups."""
    return sums.select(
        "year", "state", "state_name", aggregate.mean_from_sums().alias("disability_prevalence")
    )


def prevalence_by_second_stratum(survey: DataFrame) -> DataFrame:
    """Prevalence per (year, location, second-stratum category and level).

    The study pools sex, age group, race/ethnicity and veteran status away;
    this keeps them apart. ``n_values`` counts the estimates behind each mean.
    """
    facts = survey_plan.fact_rows(survey)
    v = F.when(survey_plan.any_disability(), F.col("data_value"))
    return facts.groupBy(
        F.col("Year").alias("year"),
        F.col("LocationAbbr").alias("state"),
        F.col("LocationDesc").alias("state_name"),
        F.col("StratificationCategory2").alias("strat_category2"),
        F.col("Stratification2").alias("strat_value2"),
    ).agg(F.avg(v).alias("disability_prevalence"), F.count(v).alias("n_values"))


def weighted_prevalence(survey: DataFrame) -> DataFrame:
    """Pooled prevalence per location, unweighted (the study's figure) and weighted.

    The weighted mean weighs each estimate by its ``WeightedNumber`` (rows
    with a value and a positive weight); it checks how much the study's
    unweighted pooling moves the figure.
    """
    facts = survey_plan.fact_rows(survey)
    cond = survey_plan.any_disability()
    v = F.when(cond, F.col("data_value"))
    w = F.when(cond & F.col("data_value").isNotNull() & (F.col("WeightedNumber") > 0), F.col("WeightedNumber"))
    return facts.groupBy(
        F.col("LocationAbbr").alias("state"), F.col("LocationDesc").alias("state_name")
    ).agg(
        F.avg(v).alias("disability_prevalence"),
        F.try_divide(F.sum(w * F.col("data_value")), F.sum(w)).alias("weighted_prevalence"),
        F.sum(w).alias("total_weight"),
    )


def indicator_trends(survey: DataFrame) -> DataFrame:
    """Per location and indicator, the yearly trend of the any-disability estimate.

    Each (location, indicator, year) is first reduced to its mean estimate,
    then a least-squares line through those yearly means gives the slope
    (change per year). Both steps are partial aggregates; ``slope`` is NULL
    with fewer than two years.
    """
    facts = survey_plan.fact_rows(survey).where(
        survey_plan.any_disability() & F.col("Year").isNotNull() & F.col("data_value").isNotNull()
    )
    keys = [
        F.col("LocationAbbr").alias("state"),
        F.col("LocationDesc").alias("state_name"),
        F.col("Indicator").alias("indicator"),
    ]
    yearly = facts.groupBy(*keys, F.col("Year").alias("year")).agg(F.avg("data_value").alias("v"))
    n = F.count(F.lit(1))
    slope = F.when((n >= 2) & (F.max("year") > F.min("year")), F.regr_slope("v", "year"))
    return yearly.groupBy("state", "state_name", "indicator").agg(
        n.alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"), slope.alias("slope")
    )


def ranked_prevalence(by_state: DataFrame) -> DataFrame:
    """Locations by pooled prevalence: missing values first, then highest first."""
    order = [
        F.col("disability_prevalence").desc_nulls_first(),
        F.col("state").asc_nulls_first(),
        F.col("state_name").asc_nulls_first(),
    ]
    return aggregate.ranked(by_state, order).select(
        "position", "state", "state_name", "disability_prevalence"
    )


def map_values(by_state: DataFrame, low: float = 40.0, high: float = 50.0) -> DataFrame:
    """Pooled prevalence per code with its position on a colour scale clamped to [low, high]."""
    return by_state.select(
        "state",
        "disability_prevalence",
        clamp(F.col("disability_prevalence"), low, high).alias("color_value"),
    )


# -- education --------------------------------------------------------------
def education_rates(responses: DataFrame) -> DataFrame:
    """Distinct (year, state name, rate) of the decoded education rows."""
    rows = payloads.education_rows(responses)
    return rows.select(
        "year", F.col("state").alias("state_name"), F.col("percent_bachelors_or_higher").alias("education_rate")
    ).distinct()


def stored_education_rates(education: DataFrame) -> DataFrame:
    """``education_rates`` read from the stored education table."""
    return education.select(
        F.col("year").cast("int").alias("year"),
        F.col("state").alias("state_name"),
        F.col("percent_bachelors_or_higher").alias("education_rate"),
    ).distinct()


def prevalence_vs_education(sums: DataFrame, responses: DataFrame) -> DataFrame:
    """Prevalence per state-year beside the education rate that the service reported last."""
    return prevalence_beside_rates(sums, education_rates(responses))


def prevalence_beside_rates(sums: DataFrame, rates: DataFrame) -> DataFrame:
    """Prevalence per state-year beside that year's education rate, rounded to two places.

    Pre-aggregated survey groups meet the distinct education rows, which
    gives the same means as pairing every fact row: a fact row paired with k
    equal education rows repeats k times, which leaves its group's mean
    unchanged. Unequal duplicate rates give separate rows.
    """
    return sums.join(rates, ["year", "state_name"], "inner").select(
        "year",
        "state",
        "state_name",
        "education_rate",
        round_half_away(aggregate.mean_from_sums()).alias("disability_prevalence"),
    )


def disability_gap(survey: DataFrame) -> DataFrame:
    """Per year, location, indicator and response, how far the two disability groups' means lie apart.

    Groups with an estimate for only one side are left out; a difference below 1e-9 is 0.
    """
    def mean_of(stratum: str) -> Column:
        side = (F.col("StratificationCategory1") == survey_plan.STATUS_CATEGORY) & (F.col("Stratification1") == stratum)
        return F.avg(F.when(side, F.col("data_value")))

    means = survey_plan.fact_rows(survey).groupBy(
        F.col("Year").alias("year"), F.col("LocationAbbr").alias("state"), F.col("LocationDesc").alias("state_name"),
        F.col("Indicator").alias("indicator"), F.col("Response").alias("response"),
    ).agg(mean_of(survey_plan.ANY_DISABILITY).alias("any_disability"), mean_of("No Disability").alias("no_disability"))
    gap = F.col("any_disability") - F.col("no_disability")
    return means.where(gap.isNotNull()).withColumn("gap", F.when(F.abs(gap) < 1e-9, 0.0).otherwise(gap))


def join_education(survey: DataFrame, responses: DataFrame) -> DataFrame:
    """Each fact row paired with every education row of its state name and year.

    The education side is bounded by (years x states), so the planner, which
    knows its size in bytes, broadcasts it and leaves the fact side in place.
    """
    facts = survey_plan.fact_rows(survey).select(
        F.col("Year").alias("year"),
        F.col("LocationAbbr").alias("state"),
        F.col("LocationDesc").alias("state_name"),
        F.col("StratificationCategory1").alias("strat_category1"),
        F.col("Stratification1").alias("strat_value1"),
        F.col("data_value").cast("float").alias("data_value"),
    )
    edu = payloads.education_rows(responses).select(
        "year", F.col("state").alias("state_name"), F.col("percent_bachelors_or_higher").alias("education_rate")
    )
    return facts.join(edu, ["year", "state_name"]).select(
        "year", "state", "state_name", "strat_category1", "strat_value1", "data_value", "education_rate"
    )


# -- income -----------------------------------------------------------------
def regional_income(income: DataFrame) -> DataFrame:
    """The income file's regional rows (exact ``Region``) with four columns."""
    return clean.filter_equals(
        income, "Stratification", REGION_STRATUM, keep=["Year", "Characteristic", "Population_Thousands", "Median_Income"]
    )


def yearly_income(income: DataFrame) -> DataFrame:
    """Mean regional median household income per year (NULL medians ignored)."""
    return (
        income.where(F.col("Stratification") == REGION_STRATUM)
        .groupBy(F.col("Year").alias("year"))
        .agg(F.avg("Median_Income").alias("avg_median_income"))
    )


def prevalence_vs_income(sums: DataFrame, income: DataFrame) -> DataFrame:
    """Per year: prevalence over every location's fact rows, beside the regional income.

    Regions are not matched to states; both sides are reduced to one row per
    year before they meet, which gives the same means as pairing every fact
    row with every regional row of its year.
    """
    yearly = (
        sums.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("v_sum").alias("v_sum"), F.sum("v_n").alias("v_n"))
        .select("year", aggregate.mean_from_sums().alias("disability_prevalence"))
    )
    return yearly.join(yearly_income(income), "year", "inner").select(
        "year", "disability_prevalence", "avg_median_income"
    )


def join_income(survey: DataFrame, income: DataFrame) -> DataFrame:
    """Each fact row paired with every regional income row of the same year (many-to-many).

    The regional rows are few, so the planner broadcasts them and leaves the fact side in place.
    """
    facts = survey_plan.fact_rows(survey).select(
        F.col("Year").alias("year"),
        F.col("LocationDesc").alias("state_name"),
        F.col("StratificationCategory1").alias("strat_category1"),
        F.col("Stratification1").alias("strat_value1"),
        F.col("data_value").cast("float").alias("data_value"),
    )
    regions = regional_income(income).select(
        F.col("Year").alias("year"),
        F.col("Characteristic").alias("characteristic"),
        F.col("Median_Income").alias("median_income"),
    )
    return facts.join(regions, "year").select(
        "year", "state_name", "strat_category1", "strat_value1", "data_value", "characteristic", "median_income"
    )


# -- health and the panel ---------------------------------------------------
def join_health(sums: DataFrame, health: DataFrame) -> DataFrame:
    """Each state-year's no-doctor share beside its prevalence, matched on the location code."""
    h = health_plan.no_doctor_by_state_year(health)
    p = prevalence_by_state_year(sums)
    return h.join(p, ["year", "state"], "inner").select(
        "year", "state", "state_name", "pct_no_doctor", "disability_prevalence"
    )


def join_year_level(paired: DataFrame, yearly: DataFrame) -> DataFrame:
    """Attach year-level prevalence and income; the state's own prevalence is replaced."""
    return paired.select("year", "state", "state_name", "pct_no_doctor").join(
        yearly.select("year", "avg_median_income", "disability_prevalence"), "year", "inner"
    )


def panel_from(year_level: DataFrame, by_education: DataFrame) -> DataFrame:
    """The panel: year-level rows meet rounded state prevalence and education on (year, name)."""
    return year_level.select("year", "state_name", "state", "pct_no_doctor", "avg_median_income").join(
        by_education.select("year", "state_name", "education_rate", "disability_prevalence"),
        ["year", "state_name"],
        "inner",
    ).select(*PANEL_COLUMNS)


def panel(survey: DataFrame, income: DataFrame, health: DataFrame, responses: DataFrame) -> DataFrame:
    """The state-by-year panel of no-doctor share, income, education and prevalence.

    Only state-years present in the survey, the health file, the regional
    income (by year) and the education responses survive.
    """
    return panel_of(shared_sums(survey), income, health, education_rates(responses))


def panel_of(sums: DataFrame, income: DataFrame, health: DataFrame, rates: DataFrame) -> DataFrame:
    """The panel from the survey sums and the education rates per (year, state name)."""
    year_level = join_year_level(join_health(sums, health), prevalence_vs_income(sums, income))
    return panel_from(year_level, prevalence_beside_rates(sums, rates))


def panel_coverage(survey: DataFrame, income: DataFrame, health: DataFrame, responses: DataFrame) -> DataFrame:
    """Which sources cover each (year, name), and whether it reaches the panel.

    Keys come from the survey (non-null year and name), the health pairing
    and the education documents (non-null year). The tagged keys are stacked
    and grouped once, so NULL names group like any other and no key set is
    joined to another; only the per-year income flag is joined, on year.
    """
    sums = shared_sums(survey)
    paired = join_health(sums, health)
    yearly = prevalence_vs_income(sums, income)
    full = panel_from(join_year_level(paired, yearly), prevalence_vs_education(sums, responses))
    flags = ("in_survey", "in_health", "in_education", "in_panel")

    def tagged(df: DataFrame, year: str, name: str, flag: str, keep_null_names: bool) -> DataFrame:
        keep = F.col(year).isNotNull() if keep_null_names else F.col(year).isNotNull() & F.col(name).isNotNull()
        return df.where(keep).select(
            F.col(year).cast("int").alias("year"),
            F.col(name).alias("name"),
            *[F.lit(f == flag).alias(f) for f in flags],
        )

    keys = (
        tagged(prevalence_by_state_year(sums), "year", "state_name", "in_survey", False)
        .unionByName(tagged(paired, "year", "state_name", "in_health", True))
        .unionByName(tagged(payloads.education_rows(responses), "year", "state", "in_education", True))
        .unionByName(tagged(full, "year", "state_name", "in_panel", True))
    )
    covered = keys.groupBy("year", "name").agg(*[F.bool_or(f).alias(f) for f in flags])
    income_years = yearly.select("year").distinct().withColumn("in_income", F.lit(True))
    return (
        covered.where(F.col("in_survey") | F.col("in_health") | F.col("in_education"))
        .join(income_years, "year", "left")
        .select(
            "year",
            "name",
            "in_survey",
            "in_health",
            "in_education",
            F.coalesce(F.col("in_income"), F.lit(False)).alias("in_income"),
            "in_panel",
        )
    )


# -- summaries of the panel -------------------------------------------------
def yearly_means(panel_df: DataFrame) -> DataFrame:
    """Per year, the means of the four measures; no rows unless the panel spans 2+ years."""
    years = panel_df.where(F.col("year").isNotNull()).agg(F.count_distinct("year")).scalar()
    means = aggregate.group_means(panel_df, "year", MEASURES)
    return means.where(years > 1).select("year", *MEASURES)


def state_means(panel_df: DataFrame) -> DataFrame:
    """Per state name, the means of the four measures over its years (a mean of rounded values)."""
    return aggregate.group_means(panel_df, "state_name", MEASURES).select("state_name", *MEASURES)


def top_states(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest mean prevalence (NULLs last, ties by name).

    Means of two-decimal values that are equal in exact arithmetic can differ
    in their last bits depending on summation order; ranking on the mean
    rounded to nine places makes such ties fall to the name, on any cluster.
    """
    order = [F.round("disability_prevalence", 9).desc_nulls_last(), F.col("state_name").asc_nulls_last()]
    return aggregate.top_k(means, order, k).select("position", "state_name", *MEASURES)


def near_max_rows(by_education: DataFrame, fraction: float = 0.98) -> DataFrame:
    """State-years whose rounded prevalence is strictly above ``fraction`` of the highest."""
    return aggregate.near_max(by_education, "disability_prevalence", fraction).select(
        "year", "state", "state_name", "education_rate", "disability_prevalence"
    )


def correlations(sums: DataFrame, income: DataFrame, health: DataFrame, responses: DataFrame) -> DataFrame:
    """Prevalence against education, no-doctor share and income, each on its own table."""
    return correlations_of(sums, income, health, education_rates(responses))


def correlations_of(sums: DataFrame, income: DataFrame, health: DataFrame, rates: DataFrame) -> DataFrame:
    """The three correlations from the survey sums and the education rates per (year, state name)."""
    edu = stats.pearson_table(prevalence_beside_rates(sums, rates), "education_rate", "disability_prevalence", "education")
    hl = stats.pearson_table(join_health(sums, health), "pct_no_doctor", "disability_prevalence", "health")
    inc = stats.pearson_table(prevalence_vs_income(sums, income), "avg_median_income", "disability_prevalence", "income")
    return edu.unionByName(hl).unionByName(inc)


def correlation_intervals(sums: DataFrame, income: DataFrame, health: DataFrame, responses: DataFrame) -> DataFrame:
    """The three correlations with 95% bootstrap intervals: ``pair, n_units, r, low, high``.

    States are drawn as a whole, since a state's years resemble each other; for income, which has one
    pair a year, years are drawn.
    """
    tables = (
        ("education", prevalence_vs_education(sums, responses), "state", "education_rate"),
        ("health", join_health(sums, health), "state", "pct_no_doctor"),
        ("income", prevalence_vs_income(sums, income), "year", "avg_median_income"),
    )
    parts = [stats.bootstrap_interval(rows, unit, driver, "disability_prevalence").select(F.lit(pair).alias("pair"), "n_units", "r", "low", "high")
             for pair, rows, unit, driver in tables]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def within_state_drivers(panel_df: DataFrame) -> DataFrame:
    """Whether prevalence moves with income, education and access inside states over time."""
    drivers = [m for m in MEASURES if m != "disability_prevalence"]
    return stats.within_group_slopes(panel_df, "state_name", drivers, "disability_prevalence")


def zscore_trends(yearly: DataFrame) -> DataFrame:
    """Standardise the three yearly feature means across years; prevalence stays raw."""
    features = [m for m in MEASURES if m != "disability_prevalence"]
    return stats.zscores(yearly, features).select(
        "year", "disability_prevalence", *[f"z_{c}" for c in features]
    )
