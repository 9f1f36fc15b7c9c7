"""Jobs over a source folder.

Each job takes a ``SparkSession`` and the folder holding the study's parquet
sources and returns a lazy DataFrame; nothing is collected. Jobs that write
to the store take an optional ``Store``; without one they open a fresh store
under the session's shared checkpoint folder, so separate runs never see each
other's tables.
"""

from __future__ import annotations

import logging
import threading
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.operators import clean, stats
from regiopanel.plans import education as education_plan
from regiopanel.plans import education_history as education_history_plan
from regiopanel.plans import estimates, full_study
from regiopanel.plans import health as health_plan
from regiopanel.plans import ingest as ingest_plan
from regiopanel.plans import locations
from regiopanel.plans import modelling
from regiopanel.plans import study
from regiopanel.plans import survey as survey_plan
from regiopanel.sources import csv as csv_source
from regiopanel.sources import payloads as payload_source
from regiopanel.sources import tables, workspace
from regiopanel.sources.sql import run_sql
from regiopanel.sources.store import Store


log = logging.getLogger(__name__)


def _store(spark: SparkSession, store: Store | None) -> Store:
    return store if store is not None else Store.fresh(spark)


def _sums(spark: SparkSession, source_dir: str) -> DataFrame:
    return study.state_year_sums(tables.survey(spark, source_dir))


def _shared_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survey sums for jobs with several branches over them: one scan, checkpointed."""
    return study.shared_sums(tables.survey(spark, source_dir))


# -- counts and lookups -------------------------------------------------------
def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each source contributes at load time: fact rows, income, health, education."""
    survey = tables.survey(spark, source_dir)
    parts = [
        ("disability", survey_plan.fact_rows(survey)),
        ("income", tables.income(spark, source_dir)),
        ("health", tables.health(spark, source_dir)),
        ("education", payload_source.education_rows(tables.payloads(spark, source_dir))),
    ]
    out = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
        out = one if out is None else out.unionByName(one)
    return out


def distinct_lookup(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Category and indicator lookups of fact rows, written as tables and returned as (lookup, value)."""
    st = _store(spark, store)
    survey = tables.survey(spark, source_dir)
    st.write_if_absent(ingest_plan.CATEGORY_TABLE, survey_plan.category_lookup(survey))
    st.write_if_absent(ingest_plan.INDICATOR_TABLE, survey_plan.indicator_lookup(survey))
    cats = st.table(ingest_plan.CATEGORY_TABLE).select(F.lit("category").alias("lookup"), F.col("category_name").alias("value"))
    inds = st.table(ingest_plan.INDICATOR_TABLE).select(F.lit("indicator").alias("lookup"), F.col("indicator_name").alias("value"))
    return cats.unionByName(inds)


def distinct_pairs(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Distinct first-stratum (category, value) pairs of fact rows, written as a table."""
    st = _store(spark, store)
    st.write_if_absent(ingest_plan.STRATIFICATION_TABLE, survey_plan.stratification_lookup(tables.survey(spark, source_dir)))
    return st.table(ingest_plan.STRATIFICATION_TABLE)


# -- prevalence ----------------------------------------------------------------
def prevalence_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disability prevalence per (location code, name), every year pooled; NULL where no estimate of the stratum exists."""
    return study.prevalence_by_state(_sums(spark, source_dir))


def prevalence_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disability prevalence per (year, location code, name); rows without a year form their own groups."""
    return study.prevalence_by_state_year(_sums(spark, source_dir))


def prevalence_vs_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state-year, prevalence (rounded to two places) beside each distinct education rate of that state and year."""
    return study.prevalence_vs_education(_sums(spark, source_dir), tables.payloads(spark, source_dir))


def prevalence_vs_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per survey year with regional income rows: prevalence over all locations beside the mean regional median income."""
    return study.prevalence_vs_income(_sums(spark, source_dir), tables.income(spark, source_dir))


def filter_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey rows that carry a measure, every column unchanged (unreadable text included)."""
    return clean.filter_not_null(tables.survey(spark, source_dir), "Data_Value")


def typed_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen typed, renamed fact columns of the rows with a measure (nothing written)."""
    return survey_plan.fact_table(tables.survey(spark, source_dir))


def prevalence_by_second_stratum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prevalence per year, location and second-stratum level (sex, age, race/ethnicity, veteran status)."""
    return study.prevalence_by_second_stratum(tables.survey(spark, source_dir))


def disability_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any-disability minus no-disability mean per year, location, indicator and response."""
    return study.disability_gap(tables.survey(spark, source_dir))


def weighted_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled prevalence per location, unweighted and weighted by the estimates' weighted counts."""
    return study.weighted_prevalence(tables.survey(spark, source_dir))


def indicator_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location and indicator, the least-squares slope of the yearly any-disability estimate."""
    return study.indicator_trends(tables.survey(spark, source_dir))


def health_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean share of adults without a personal doctor per (year, state code) from the wide health file."""
    return health_plan.no_doctor_by_state_year(tables.health(spark, source_dir))


def sort_desc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations ranked by pooled prevalence, missing values first."""
    return study.ranked_prevalence(study.prevalence_by_state(_sums(spark, source_dir))).orderBy("position")


def preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the survey extract, all columns; only ``n`` rows leave the scan."""
    survey = tables.survey(spark, source_dir)
    place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    return survey.where(place[1] < n).orderBy(*place).limit(n)


def map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled prevalence per location code with its position on a colour scale clamped to 40-50."""
    return study.map_values(study.prevalence_by_state(_sums(spark, source_dir)))


# -- loading into the store ------------------------------------------------------
def full_refresh(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Clear the store, load all sources into seven tables, report row counts."""
    st = _store(spark, store)
    return ingest_plan.full_refresh(
        st,
        tables.survey(spark, source_dir),
        tables.income(spark, source_dir),
        tables.health(spark, source_dir),
        tables.payloads(spark, source_dir),
    )


def refresh_and_study(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Reload the store, compute the study from it and write its results as tables; returns every table's row count."""
    return full_study.refresh(_store(spark, store), lambda: {
        "survey": tables.survey(spark, source_dir),
        "income": tables.income(spark, source_dir),
        "health": tables.health(spark, source_dir),
        "responses": tables.payloads(spark, source_dir),
    })


def survey_ingest(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the survey's fact rows and the three lookups into the store (each unless present); returns the fact rows."""
    return ingest_plan.survey_ingest(_store(spark, store), tables.survey(spark, source_dir))


def income_ingest(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the income file unchanged as ``income_data`` (unless present); returns its rows."""
    return ingest_plan.income_ingest(_store(spark, store), tables.income(spark, source_dir))


def income_ingest_clean(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the income file with cleaned column names as ``income_data`` (unless present)."""
    return ingest_plan.income_ingest(_store(spark, store), tables.income(spark, source_dir), clean_names=True)


def health_ingest_wide(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the wide health file unchanged as ``health_data`` (unless present)."""
    return ingest_plan.health_ingest(_store(spark, store), tables.health(spark, source_dir))


def health_ingest_long(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the health file unpivoted to (year, metric, demographic, state, value) as ``health_data``."""
    return ingest_plan.health_ingest(_store(spark, store), tables.health(spark, source_dir), long=True)


def education_ingest(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Decode each year's latest successful response into the collection and the table."""
    return education_plan.ingest(_store(spark, store), tables.payloads(spark, source_dir))


def survey_value_quarantine(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Survey rows with unreadable measure or count text, written to their own table."""
    return ingest_plan.quarantine_ingest(_store(spark, store), tables.survey(spark, source_dir))


def documents_scan(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the education document dump into a collection and read it back in full."""
    st = _store(spark, store)
    st.load_documents(education_plan.COLLECTION, education_plan.typed_documents(tables.education_docs(spark, source_dir)))
    return education_plan.collection(st)


def documents_to_table(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the education document dump as the typed ``education_data`` table."""
    st = _store(spark, store)
    st.load_documents(education_plan.COLLECTION, education_plan.typed_documents(tables.education_docs(spark, source_dir)))
    return education_plan.load_table(st)


def csv_export(spark: SparkSession, source_dir: str, path: str | None = None, replace: bool = False) -> DataFrame:
    """Write the panel as headed CSV files and read them back with the panel's types.

    Without ``path`` the export goes to a folder of this application under the shared checkpoint folder,
    where it takes the place of an earlier export of the same sources. A ``path`` must be new, unless
    ``replace=True`` allows replacing an export there.
    """
    own = f"{workspace.checkpoint_root(spark)}/panel-csv-{spark.sparkContext.applicationId}-{zlib.crc32(source_dir.encode()):08x}"
    out = path or own
    df = panel(spark, source_dir)
    csv_source.write_csv(df, out, mode="overwrite" if replace or path is None else "errorifexists")
    return csv_source.read_csv(spark, out, df.schema)


# -- data quality ------------------------------------------------------------------
def education_fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requested year 2015-2022: attempts, successes, the response used and how many rows it gave."""
    return education_plan.fetch_audit(tables.payloads(spark, source_dir))


def json_rows_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every successful education response decoded to (request, year, state, code, percent) rows."""
    return education_plan.decoded_responses(tables.payloads(spark, source_dir))


def health_column_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each state column of the wide health file: type, empty and unreadable cells, known code."""
    return health_plan.column_audit(tables.health(spark, source_dir), tables.survey(spark, source_dir))


def survey_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows of the survey extract per location code."""
    return survey_plan.duplicate_rows(tables.survey(spark, source_dir))


def approx_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of prevalence estimates per location code."""
    return survey_plan.value_quantiles(tables.survey(spark, source_dir))


def state_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location codes spelled with several names, and names carried by several codes."""
    return survey_plan.name_conflicts(tables.survey(spark, source_dir))


def estimate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey estimates that clearly rose or fell against the year before, judged by their confidence limits."""
    return estimates.estimate_changes(tables.survey(spark, source_dir))


def national_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published national estimate beside the weighted mean of its locations."""
    return estimates.national_check(tables.survey(spark, source_dir))


def location_crosswalk(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Survey locations with their education-service code and health column, written as table ``locations``."""
    return locations.ingest(
        _store(spark, store), tables.survey(spark, source_dir), tables.payloads(spark, source_dir), tables.health(spark, source_dir))


def education_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-years whose education rate was added, removed or changed since the stored documents."""
    return education_history_plan.revisions(tables.education_docs(spark, source_dir), tables.payloads(spark, source_dir))


def education_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every education rate with the period in which it was the current one."""
    return education_history_plan.history(tables.education_docs(spark, source_dir), tables.payloads(spark, source_dir))


def education_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """An education rate for every state and year 2015-2022, gaps between reported years interpolated."""
    return education_history_plan.series(tables.payloads(spark, source_dir))


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """The survey's measure and count text beside their numeric readings (NULL when unreadable)."""
    return survey_plan.coerce_measures(tables.survey(spark, source_dir))


# -- joins and the panel ------------------------------------------------------------
def join_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each survey fact row beside every education row of its state name and year."""
    return study.join_education(tables.survey(spark, source_dir), tables.payloads(spark, source_dir))


def join_income(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each survey fact row beside every regional income row of its year."""
    return study.join_income(tables.survey(spark, source_dir), tables.income(spark, source_dir))


def join_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state-year's no-doctor share beside its prevalence, matched on location code."""
    return study.join_health(_sums(spark, source_dir), tables.health(spark, source_dir))


def join_year_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """The health pairing with the year-level prevalence and income attached."""
    sums = _shared_sums(spark, source_dir)
    return study.join_year_level(
        study.join_health(sums, tables.health(spark, source_dir)),
        study.prevalence_vs_income(sums, tables.income(spark, source_dir)),
    )


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The state-by-year study panel."""
    return study.panel(
        tables.survey(spark, source_dir),
        tables.income(spark, source_dir),
        tables.health(spark, source_dir),
        tables.payloads(spark, source_dir),
    )


def _panel_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel checkpointed once, for jobs that read it more than once.

    The yearly summaries and the model queries read the panel in their main
    plan and again in scalar subqueries (the number of years, the moments,
    the split statistics); one state-year-sized checkpoint serves them all
    instead of rebuilding the joins each time.
    """
    workspace.checkpoint_root(spark)
    return panel(spark, source_dir).checkpoint(eager=True)


def panel_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sources cover each (year, name) and whether it reaches the panel."""
    return study.panel_coverage(
        tables.survey(spark, source_dir),
        tables.income(spark, source_dir),
        tables.health(spark, source_dir),
        tables.payloads(spark, source_dir),
    )


def yearly_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the means of the four panel measures (only when the panel spans two or more years)."""
    return study.yearly_means(_panel_table(spark, source_dir))


def state_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state, the means of the four panel measures over its years."""
    return study.state_means(panel(spark, source_dir))


def top_k(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest mean panel prevalence, with their positions."""
    return study.top_states(study.state_means(panel(spark, source_dir)), k)


def select_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel's numeric measure columns, without the year key."""
    return clean.select_numeric(panel(spark, source_dir), exclude=["year"])


def _education_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-year prevalence beside education, over the shared survey sums."""
    return study.prevalence_vs_education(_shared_sums(spark, source_dir), tables.payloads(spark, source_dir))


def near_max_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """State-years whose rounded prevalence is within 2% of the highest."""
    return study.near_max_rows(_education_pairs(spark, source_dir))


# -- reshaping and cleaning -----------------------------------------------------------
def normalize_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide health file with trimmed, lower-cased, underscored column names."""
    return clean.normalize_columns(tables.health(spark, source_dir))


def filter_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide health rows of the no-personal-doctor metrics, without the race/ethnicity breakdown."""
    return health_plan.no_doctor_rows(tables.health(spark, source_dir))


def filter_stratum(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional rows of the income file, four columns."""
    return study.regional_income(tables.income(spark, source_dir))


def stringify_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The income file with every column as text."""
    return clean.stringify_columns(tables.income(spark, source_dir))


def unpivot_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state column of the wide health file as (state, value) rows; empty cells kept."""
    return health_plan.long_cells(tables.health(spark, source_dir))


def melt_drop_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The no-doctor health cells holding a number as (year, state code, demographic, percentage)."""
    return health_plan.no_doctor_cells(tables.health(spark, source_dir))


# -- statistics ---------------------------------------------------------------------
def pearson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prevalence correlated with education, no-doctor share and income, each over its own table."""
    return study.correlations(
        _shared_sums(spark, source_dir),
        tables.income(spark, source_dir),
        tables.health(spark, source_dir),
        tables.payloads(spark, source_dir),
    )


def correlation_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three correlations of ``pearson`` with 95% bootstrap intervals."""
    return study.correlation_intervals(
        _shared_sums(spark, source_dir),
        tables.income(spark, source_dir),
        tables.health(spark, source_dir),
        tables.payloads(spark, source_dir),
    )


def within_state_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slope and correlation of prevalence on each driver inside states, lasting differences set aside."""
    return study.within_state_drivers(panel(spark, source_dir))


def pearson_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the correlation of no-doctor share with prevalence over the state pairs."""
    return stats.pearson_by_group(join_health(spark, source_dir), "year", "pct_no_doctor", "disability_prevalence")


def filter_abs_threshold(spark: SparkSession, source_dir: str, threshold: float = 0.1) -> DataFrame:
    """Years whose no-doctor correlation exceeds ``threshold`` in size (a cut-off, not a test)."""
    by_year = pearson_by_group(spark, source_dir)
    return by_year.where(F.abs("r") > threshold).select("year", "r")


def corr_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise-complete correlation matrix of the four panel measures, long form."""
    return stats.corr_matrix(panel(spark, source_dir), study.MEASURES)


def corr_lower_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each pair of panel measures once, without the diagonal."""
    return stats.lower_triangle(corr_matrix(spark, source_dir), study.MEASURES)


def top_k_corr_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlations of the four mean measures over the ten top-prevalence states.

    Means agreeing to six decimal places count as constant.
    """
    return stats.corr_matrix(top_k(spark, source_dir), study.MEASURES, places=6)


def trend_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of rounded prevalence on education rate with a 95% band."""
    return stats.trend_line(_education_pairs(spark, source_dir), "education_rate", "disability_prevalence")


def group_mean_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean and 95% interval of the no-doctor share and of prevalence across states."""
    return stats.mean_interval(join_health(spark, source_dir), "year", ["pct_no_doctor", "disability_prevalence"])


def zscore_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly feature means standardised across years; prevalence left raw."""
    return study.zscore_trends(yearly_means(spark, source_dir))


# -- models -------------------------------------------------------------------------
_MODEL_CACHE: dict[tuple, modelling.ModelStudy] = {}
_MODEL_LOCK = threading.Lock()


def ml_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The complete panel rows with the three features and the label."""
    return modelling.features(panel(spark, source_dir))


def _model_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelling.features(_panel_table(spark, source_dir))


def ml_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seeded 80/20 holdout flag of each modelling row."""
    return modelling.split(_model_rows(spark, source_dir)).select("year", "state_name", "is_test")


def ml_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The modelling rows with features scaled by training-row statistics."""
    return modelling.scaled(modelling.split(_model_rows(spark, source_dir)))


def model_study_fit(spark: SparkSession, source_dir: str) -> modelling.ModelStudy:
    """The modelling table of a source folder, prepared once per session.

    The panel is built once, scaled and checkpointed to the shared folder;
    models are fitted on it when a query first needs them and kept for later
    model queries of the session, until a source file changes.
    """
    names = (tables.SURVEY, tables.INCOME, tables.HEALTH, tables.PAYLOADS)
    key = (spark.sparkContext.applicationId, source_dir, tables.version(spark, source_dir, names))
    with _MODEL_LOCK:
        if key not in _MODEL_CACHE:
            for old in [k for k in _MODEL_CACHE if k[:2] == key[:2]]:
                del _MODEL_CACHE[old]
            _MODEL_CACHE[key] = modelling.ModelStudy.prepare(ml_scale(spark, source_dir))
        return _MODEL_CACHE[key]


def model_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three models' holdout and cross-validated scores, with the best one marked; logs its feature ranking."""
    fitted = model_study_fit(spark, source_dir)
    summary = fitted.summary()
    for ranking in (fitted.best_importances(), fitted.best_coefficients()):
        for position, feature, weight in ranking.orderBy("position").collect():
            log.info("best model, feature %s: %s (%.4f)", position, feature, weight)
    return summary


def ml_model_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three models ranked by holdout R-squared (ties to the model listed first)."""
    return model_study_fit(spark, source_dir).selection()


def ml_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares fit on the scaled features."""
    return model_study_fit(spark, source_dir).coefficients()


def ml_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout predictions of the 100-tree random forest."""
    return model_study_fit(spark, source_dir).predictions("Random Forest")


def ml_gradient_boosting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout predictions of the 100-stage gradient boosting."""
    return model_study_fit(spark, source_dir).predictions("Gradient Boosting")


def ml_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout labels beside the best model's predictions, with the label range."""
    return model_study_fit(spark, source_dir).best_predictions()


def ml_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout mean squared error and R-squared of each model."""
    return model_study_fit(spark, source_dir).metrics().select("model", "mse", "r2")


def ml_cross_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five-fold cross-validated R-squared (mean and spread) of each model."""
    return model_study_fit(spark, source_dir).cross_validation().select("model", "cv_r2_mean", "cv_r2_std")


def ml_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The features ranked by impurity importance when a tree ensemble is best."""
    return model_study_fit(spark, source_dir).best_importances()


def ml_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The linear coefficients ranked by signed value when the linear model is best."""
    return model_study_fit(spark, source_dir).best_coefficients()


def year_ahead_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Squared error of each year's prevalence predicted from earlier years, by each model and by the last known figure."""
    return modelling.year_ahead_backtest(ml_features(spark, source_dir))


# -- SQL ------------------------------------------------------------------------------
# Fact rows of one year and first stratum per location name: count and mean estimate.
STATE_MEANS_SQL = """
SELECT LocationDesc AS state_name,
       COUNT(*) AS n_rows,
       AVG(data_value) AS mean_value
FROM {facts}
WHERE Year = :year AND Stratification1 = :stratum
GROUP BY LocationDesc
"""


def sql_query(spark: SparkSession, source_dir: str, year: int = 2019, stratum: str = "Any Disability") -> DataFrame:
    """Run SQL over the fact rows with the year and stratum bound as parameters."""
    facts = survey_plan.fact_rows(tables.survey(spark, source_dir))
    return run_sql(spark, STATE_MEANS_SQL, {"year": year, "stratum": stratum}, facts=facts)
