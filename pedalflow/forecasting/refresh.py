"""Incrementally refresh a model table by refitting only the series whose history has changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.forecasting import additive
from pedalflow.forecasting.spec import ModelSpec
from pedalflow.runtime import checkpoint_reliably
from pedalflow.sources.tables import Table


def refresh_models(
    series: DataFrame,
    keys: Sequence[str],
    model_table: Table,
    spec: ModelSpec = ModelSpec(),
) -> DataFrame:
    """Update ``model_table`` to match a full refit of ``series`` and return it with each model's ``action``.

    Each model stores a fingerprint of its training rows and settings, so late-arriving trips, revised weather
    and changed settings are detected without retaining the previous series. A model is 'kept' if its fingerprint
    matches and 'refitted' otherwise. Series without a model are 'new'; models of removed series are dropped.
    """
    series = checkpoint_reliably(series)
    keys = list(keys)
    row_hash = F.xxhash64(F.lit(repr(spec)), "ds", "y", *spec.regressors)
    fingerprints = series.groupBy(*keys).agg(F.bit_xor(row_hash).alias("fingerprint"))
    model_table.recover()
    if not model_table.exists():
        models = additive.fit(series, keys, spec).join(fingerprints, keys)
        return model_table.store(models.withColumn("action", F.lit("new")))

    stored_models = model_table.read()
    stored_fingerprints = stored_models.select(
        *keys, F.col("fingerprint").alias("known")
    )
    action = (
        F.when(F.isnull("known"), "new")
        .when(F.col("known") == F.col("fingerprint"), "kept")
        .otherwise("refitted")
    )
    actions = checkpoint_reliably(
        fingerprints.join(stored_fingerprints, keys, "left")
        .withColumn("action", action)
        .drop("known")
    )
    unchanged_models = stored_models.drop("fingerprint", "action").join(
        actions.filter("action = 'kept'"), keys
    )
    changes = actions.filter("action != 'kept'")
    fitted_models = additive.fit(
        series.join(changes, keys, "left_semi"), keys, spec
    ).join(changes, keys)
    model_table.rewrite(unchanged_models.unionByName(fitted_models))
    return model_table.read()
