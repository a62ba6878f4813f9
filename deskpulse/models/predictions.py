"""Predictive models trained on historical data and evaluated on a holdout period."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    inline,
    lit,
    substring_index,
    try_divide,
    when,
)

from deskpulse.functions.severity import TEMPERATURE_WARNING
from deskpulse.functions.times import (
    midnight,
    plus_seconds,
    seconds_between,
    is_within_seconds,
)
from deskpulse.models.normals import is_plausible_temperature
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.inventory import UNKNOWN, with_inventory
from deskpulse.operators.timeline import (
    Timeline,
    max_aggregate,
    min_aggregate,
    nearest,
    total,
)
from deskpulse.parsers.battery import acpi_battery
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.devices import parse_power_profiles
from deskpulse.sources.schemas import MESSAGE_KEYS
from deskpulse.sources.storage import Folder, get_job_folder, materialize
from deskpulse.sources.tables import read_gauges, read_table
from deskpulse.sources.versioned import VersionStore, publish

# Default start date (UTC) of the holdout period, which is excluded from training.
HOLDOUT_START_DATE = date(2025, 3, 31)

OVERHEAT_HORIZON_S = 300
OVERHEAT_FEATURES = (
    "celsius",
    "previous_c",
    "usual_c",
    "hot_share",
    "hot_recency",
    "cpu",
    "usual_cpu",
)

# Minimum examples for a seconds-per-percent rate. Smaller groups fall back to a coarser rollup level.
MIN_RATE_EXAMPLES = 5


def overheat_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the risk of overheating within five minutes for each holdout reading below the warning temperature.

    A logistic regression is trained on data before ``holdout_from``, saved under ``model``, and
    reloaded to populate the ``scores`` table. The ``quality`` table reports the ROC AUC, and sets
    ``untrained`` if there was no training data, in which case every risk is 0.5.
    """
    folder = get_job_folder(spark, output_dir, "overheat_prediction")
    cutoff = midnight(holdout_from)
    examples = materialize(
        build_overheat_examples(read_gauges(spark, data_dir, ["cpu", "temperature"]))
    )
    examples = with_inventory(
        examples, read_table(spark, data_dir, "hosts"), "model", reduced=False
    )
    # Avoid label leakage by excluding examples whose prediction horizon extends into the holdout period.
    training = examples.where(plus_seconds("ts", OVERHEAT_HORIZON_S) < cutoff)
    predicted = _with_risk(
        examples.where(col("ts") >= cutoff), training, folder / "model"
    )
    scored = publish(
        predicted.select(*MESSAGE_KEYS, "overheated", "risk"), folder / "scores"
    )
    publish(
        roc_report(scored).withColumn("untrained", lit(training.isEmpty())),
        folder / "quality",
    )
    return scored


def build_overheat_examples(readings: DataFrame) -> DataFrame:
    """Build the ``overheated`` label and point-in-time host features for each reading below the warning temperature."""
    value = col("value")
    ts = col("ts")
    is_cpu = col("metric") == "cpu"
    is_hot = ~is_cpu & (value >= TEMPERATURE_WARNING)
    celsius = when(~is_cpu & is_plausible_temperature(value), value)
    cpu = when(is_cpu & value.between(0, 100), value)
    # Examples sort last on timestamp ties, so simultaneous readings contribute to their features, not their label.
    flagged = readings.select(
        *MESSAGE_KEYS, "metric", "value", (~is_cpu & ~is_hot).alias("is_example")
    )
    history = (
        Timeline.of(flagged, ["host"], ["ts", "is_example", "seq"])
        .before(
            last_c=nearest(celsius),
            sum_c=total(celsius),
            n_c=total(celsius.isNotNull().cast("int")),
            n_hot=total((celsius >= TEMPERATURE_WARNING).cast("int")),
            last_hot=max_aggregate(when(celsius >= TEMPERATURE_WARNING, ts)),
            last_cpu=nearest(cpu),
            sum_cpu=total(cpu),
            n_cpu=total(cpu.isNotNull().cast("int")),
        )
        .where(~is_cpu)
        .after(next_hot=min_aggregate(when(is_hot, ts)))
    )
    current_c = coalesce(celsius, "last_c", lit(TEMPERATURE_WARNING / 2))
    features = {
        "celsius": current_c,
        "previous_c": coalesce("last_c", current_c),
        "usual_c": coalesce(try_divide("sum_c", "n_c"), current_c),
        "hot_share": try_divide("n_hot", "n_c"),
        "hot_recency": exp(-seconds_between("last_hot", ts) / OVERHEAT_HORIZON_S),
        "cpu": col("last_cpu"),
        "usual_cpu": try_divide("sum_cpu", "n_cpu"),
    }
    return history.rows.where("is_example").select(
        *MESSAGE_KEYS,
        is_within_seconds("ts", "next_hot", OVERHEAT_HORIZON_S).alias("overheated"),
        *(coalesce(features[name], lit(0.0)).alias(name) for name in OVERHEAT_FEATURES),
    )


def roc_report(scored: DataFrame) -> DataFrame:
    """Return one row with example and overheat counts and ``roc_auc``, which is null unless both classes occur."""
    counts = scored.agg(
        count("*").alias("n_examples"), count_if("overheated").alias("n_overheated")
    )
    n_examples, n_overheated = counts.first()
    auc = None
    if 0 < n_overheated < n_examples:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            _with_label(scored)
        )
    return counts.withColumn("roc_auc", lit(auc).cast("double"))


def _with_label(examples: DataFrame) -> DataFrame:
    return examples.withColumn("label", col("overheated").cast("double"))


def _with_risk(
    examples: DataFrame, training: DataFrame, model_folder: Folder
) -> DataFrame:
    if training.isEmpty():
        return examples.withColumn("risk", lit(0.5))
    stages = [
        FeatureHasher(inputCols=["model"], outputCol="hardware", numFeatures=64),
        VectorAssembler(
            inputCols=[*OVERHEAT_FEATURES, "hardware"], outputCol="features"
        ),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=25),
    ]
    versions = VersionStore(model_folder)
    with versions.writing(versions.next_number()) as folder:
        Pipeline(stages=stages).fit(_with_label(training)).save(folder.path)
    scored = PipelineModel.load(versions.newest().path).transform(examples)
    return scored.withColumn("risk", vector_to_array("probability")[1])


def battery_runtime_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    holdout_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the remaining runtime of each discharging battery in the holdout period, even without a firmware estimate.

    Runtime is roughly proportional to charge, at a rate that depends on hardware model and power
    profile. Rates are fitted to the firmware estimates before ``holdout_from`` and written to the
    ``rates`` table. Predictions go to ``scores``, and ``quality`` compares their mean absolute error with
    a constant baseline. If there were no estimates to train on, ``untrained`` is set and all predictions are 0.
    """
    folder = get_job_folder(spark, output_dir, "battery_runtime_model")
    cutoff = midnight(holdout_from)
    captures = read_table(spark, data_dir, "captures")
    first_battery = inline(array(acpi_battery(substring_index("payload", "\n", 1))))
    discharging = (
        filter_by_source(captures, "acpi")
        .where(col("payload").rlike(r"\ABattery [0-9]+: Discharging, "))
        .select(*MESSAGE_KEYS, first_battery)
        .where(col("pct") > 0)
        .select(*MESSAGE_KEYS, "pct", col("remaining_s").alias("reported_s"))
    )
    joined = as_of_join(
        discharging, parse_power_profiles(captures), ["host"], ["profile"]
    ).fillna(UNKNOWN, "profile")
    examples = with_inventory(
        materialize(joined),
        read_table(spark, data_dir, "hosts"),
        "model",
        reduced=False,
    )

    training = examples.where((col("ts") < cutoff) & col("reported_s").isNotNull())
    rates = publish(_fit_runtime_rates(training), folder / "rates")
    predicted = _with_predicted_time(examples.where(col("ts") >= cutoff), rates)
    scored = publish(
        predicted.select(*MESSAGE_KEYS, "pct", "reported_s", "predicted_s"),
        folder / "scores",
    )

    def mean_absolute_error(prediction: Column) -> Column:
        return avg(F.abs(prediction - col("reported_s")))

    quality = scored.withColumn(
        "constant_s", training.agg(avg("reported_s")).scalar()
    ).agg(
        count("reported_s").alias("n_checked"),
        mean_absolute_error(col("predicted_s")).alias("mean_error_s"),
        mean_absolute_error(col("constant_s")).alias("constant_error_s"),
    )
    publish(quality.withColumn("untrained", lit(rates.isEmpty())), folder / "quality")
    return scored


def _fit_runtime_rates(training: DataFrame) -> DataFrame:
    """Compute seconds per percent of charge by model and profile, by model (null profile) and overall (both null)."""
    rates = training.rollup("model", "profile").agg(
        count("*").alias("n_examples"),
        (F.sum(col("reported_s").cast("double")) / F.sum("pct")).alias("s_per_pct"),
    )
    return rates.where((col("n_examples") >= MIN_RATE_EXAMPLES) | col("model").isNull())


def _with_predicted_time(examples: DataFrame, rates: DataFrame) -> DataFrame:
    profile_rates = rates.select(
        "model", "profile", col("s_per_pct").alias("profile_rate")
    )
    model_rates = rates.where(col("profile").isNull()).select(
        "model", col("s_per_pct").alias("model_rate")
    )
    overall = rates.where(col("model").isNull()).agg(F.max("s_per_pct")).scalar()
    joined = examples.join(profile_rates, ["model", "profile"], "left").join(
        model_rates, "model", "left"
    )
    return joined.withColumn(
        "predicted_s",
        col("pct") * coalesce("profile_rate", "model_rate", overall, lit(0.0)),
    )
