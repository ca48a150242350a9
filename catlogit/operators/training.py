"""Training: proposals, per-feature averaging, truncation, passes and fits.

A pass is not online: every example reads the same start model.  Fits run over blocks of
examples, see ``catlogit.operators.blocks``.  Fits with admission first split their
examples into occurrences; as one Spark plan a pass is then::

    occurrences (row_id, label, feature), hash-partitioned and sorted by row_id
      -> left join the start model on feature (broadcast if its size allows)
      -> window sum of weights per row_id       (margin; no shuffle, no sort)
      -> gradient and the rule's proposals per occurrence (codegen expressions)
      -> partial avg per feature -> shuffle on feature -> final avg
      -> keep |mean weight| > threshold (NaN fails)

The only shuffle of a broadcast pass carries partial aggregates, at most one
record per feature and partition.  When the model outgrows the broadcast
bound, the join becomes a shuffle join and the window re-partitions by
row_id; adaptive execution splits skewed join keys such as ``bias``.

The loss of a pass is measured on the start model, before the update.  Every
example has exactly one ``bias`` occurrence, so the loss travels as an extra
sum on the ``bias`` group of the same aggregation: no second job.

Each pass's result is written with a reliable ``checkpoint`` (the session's
``spark.checkpoint.dir``), which cuts the lineage and survives lost
executors.  The occurrences are checkpointed once per fit, which also fixes
the row ids they carry.

Single passes from a small model (``step``) keep each example in one row instead; see
``catlogit.operators.passes``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel

from catlogit.functions import logistic, tokens
from catlogit.operators import occurrences as occ_ops
from catlogit.operators import row_lookup, scoring
from catlogit.operators.blocks import Blocks
from catlogit.operators.passes import Setting, as_state, next_state, single_pass, slot_model
from catlogit.session import checkpoint_root, default_partitions, written

HISTORY_SCHEMA = "iteration int, loss double"
#: Larger models are not broadcast for a single pass: jobs make one for each day, and every
#: broadcast goes through Spark's driver.
STEP_BROADCAST_ROWS = 100_000


def model_schema(rule) -> T.StructType:
    b, c = rule.state_columns
    return T.StructType(
        [T.StructField("feature", T.StringType())]
        + [T.StructField(n, T.DoubleType()) for n in ("weight", b, c)]
    )


def empty_model(spark: SparkSession, rule) -> DataFrame:
    return spark.createDataFrame([], model_schema(rule))


def prepare_occurrences(
    encoded: DataFrame, num_partitions: Optional[int] = None, keep: tuple = ()
) -> DataFrame:
    """Occurrences ``row_id, label, [keep], feature`` for a one-off pass.

    Examples get a unique ``row_id`` before the explode (expressions beside a
    generator in one select are evaluated once per generated row), are
    hash-partitioned by it and sorted, so the per-example window needs no
    further shuffle.
    """
    n = num_partitions or default_partitions(encoded.sparkSession)
    own = [c for c in ("example_key",) if c in encoded.columns]
    ids = encoded.select(F.monotonically_increasing_id().alias("row_id"), "label", *keep, *own, "tokens")
    occ = ids.repartition(n, "row_id").select("row_id", "label", *keep, *own, F.explode("tokens").alias("feature"))
    return _with_draw_key(occ).sortWithinPartitions("row_id")


def _with_draw_key(occ: DataFrame) -> DataFrame:
    """Replace ``example_key`` by ``draw_key``, a hash of the example's own key and the token text.

    Admission draws hang on it, so they don't change with the partitioning.
    """
    if "example_key" not in occ.columns:
        return occ
    return occ.withColumn("draw_key", F.xxhash64("example_key", "feature")).drop("example_key")


@dataclass
class TrainingInput:
    """Materialized training occurrences with tokens encoded as integer ids.

    ``occ``: ``row_id, label, fid, is_bias, field_pos, is_frequent``,
    hash-partitioned and sorted by ``row_id`` and persisted.  ``vocabulary``:
    ``fid, feature, is_frequent``, checkpointed.  ``small``: the vocabulary may
    be broadcast, and so may any model a pass over these examples returns.
    """

    occ: DataFrame
    vocabulary: DataFrame
    small: bool

    @property
    def frequent(self) -> DataFrame:
        """Ids of tokens found in more examples than a partition holds on average.

        They number at most the partitions times the tokens of an example.
        """
        return self.vocabulary.where("is_frequent").select("fid")

    def unpersist(self) -> None:
        self.occ.unpersist()


def prepare_training(encoded: DataFrame, num_partitions: Optional[int] = None) -> TrainingInput:
    """Materialize encoded examples (``label, tokens``) for a series of passes.

    The examples are written once with a reliable checkpoint (fixing their
    ids), their distinct tokens get integer ids (checkpointed too), and the
    long form is built by one shuffle of the one-row-per-example form, an
    explode, a join with the vocabulary and a local sort, then persisted.
    Passes then join and aggregate on long keys instead of token text, and
    the persisted relation keeps its partitioning and order, so the
    per-example window needs no shuffle and no sort.  A lost cached block is
    recomputed from the checkpoints by the same deterministic steps.
    """
    spark = encoded.sparkSession
    checkpoint_root(spark)
    n = num_partitions or default_partitions(spark)
    own = [c for c in ("example_key",) if c in encoded.columns]
    wide = encoded.select(
        F.monotonically_increasing_id().alias("row_id"), "label", *own, "tokens"
    ).checkpoint(eager=True)
    vocabulary = (
        wide.select(F.explode("tokens").alias("feature")).groupBy("feature").count()
        .select(F.monotonically_increasing_id().alias("fid"), "feature",
                (F.col("count") > wide.count() / n).alias("is_frequent"))
        .checkpoint(eager=True)
    )
    small = scoring.should_broadcast(vocabulary)
    long_form = _with_draw_key(wide.repartition(n, "row_id").select(
        "row_id", "label", *own, F.explode("tokens").alias("feature")))
    if small:
        joined = long_form.join(F.broadcast(vocabulary), "feature")
    else:
        joined = long_form.join(vocabulary.hint("merge"), "feature").repartition(n, "row_id")
    occ = (
        joined.select(
            "row_id", "label", "fid",
            (F.col("feature") == F.lit(tokens.BIAS)).alias("is_bias"),
            tokens.token_position("feature").alias("field_pos"), "is_frequent",
            *(c for c in joined.columns if c == "draw_key"),
        )
        .sortWithinPartitions("row_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return TrainingInput(occ, vocabulary, small)


def _lookup(vocabulary: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(vocabulary) if small else vocabulary.hint("merge")


def to_ids(model: DataFrame, data: TrainingInput, rule) -> DataFrame:
    """A model keyed by token text, re-keyed by the vocabulary's ids.

    Tokens that do not occur in the examples are left out: a pass would drop
    them anyway.
    """
    b, c = rule.state_columns
    return model.join(_lookup(data.vocabulary, data.small), "feature").select("fid", "weight", b, c)


def to_features(model_ids: DataFrame, data: TrainingInput, rule) -> DataFrame:
    """A model keyed by ids, re-keyed by token text."""
    b, c = rule.state_columns
    return model_ids.join(_lookup(data.vocabulary, data.small), "fid").select(
        "feature", "weight", b, c)


@dataclass(frozen=True)
class Admission:
    """Admission of unknown tokens: ``rates(field_pos, rate)``, at most one per field."""

    rates: DataFrame
    seed: int = 0


def proposals(
    occ: DataFrame,
    model: DataFrame,
    rule,
    *,
    iteration: int = 1,
    admission: Optional[Admission] = None,
    with_loss: bool = False,
    broadcast: Optional[bool] = None,
    keep: tuple = (),
    key: str = "feature",
    frequent: Optional[DataFrame] = None,
) -> DataFrame:
    """Per occurrence: ``[keep], <key>, weight, <b>, <c>`` proposed by ``rule``.

    ``key`` is ``feature`` (token text) or ``fid`` for occurrences from
    ``prepare_training``, which also carry ``is_bias`` and ``field_pos``.
    With ``with_loss`` the ``bias`` occurrence of each example also carries
    the example's reported loss in ``_loss`` (NULL elsewhere).
    """
    b, c = rule.state_columns
    encoded_ids = key != "feature"
    is_bias = F.col("is_bias") if encoded_ids else (F.col("feature") == F.lit(tokens.BIAS))
    position = F.col("field_pos") if encoded_ids else tokens.token_position("feature")
    j = scoring.attach_state(occ, model, (b, c), broadcast, key, frequent)
    by_row = Window.partitionBy("row_id")
    j = j.withColumn("_margin", F.sum("weight").over(by_row))
    penalized = with_loss and rule.regularized_loss
    if penalized:
        j = j.withColumn("_abs", F.sum(F.abs("weight")).over(by_row)).withColumn(
            "_sq", F.sum(F.col("weight") * F.col("weight")).over(by_row)
        )
    p = logistic.sigmoid("_margin")
    g = rule.gradient(F.col("label"), p)
    w1, b1, c1 = rule.propose(F.col("weight"), F.col(b), F.col(c), g)
    cols = [F.col(k) for k in keep] + [
        F.col(key), w1.alias("weight"), b1.alias(b), c1.alias(c)
    ]
    if with_loss:
        loss = rule.row_loss(F.col("label"), p)
        if penalized:
            loss = loss + rule.penalty(F.col("_abs"), F.col("_sq"))
        cols.append(F.when(is_bias, loss).alias("_loss"))
    if admission is not None:
        rates = F.broadcast(
            admission.rates.select(F.col("field_pos").alias("_pos"), F.col("rate").alias("_rate"))
        )
        j = j.withColumn("_pos_of", position).withColumn("_bias_of", is_bias).join(
            rates, F.col("_pos_of") == F.col("_pos"), "left"
        )
        drawn = [F.col("draw_key")] if "draw_key" in occ.columns else [F.col("row_id"), F.col(key)]
        j = j.where(
            (F.col("known") | F.col("_bias_of") | F.col("_rate").isNull())
            | (occ_ops.hash_uniform(F.lit(admission.seed), F.lit(iteration), *drawn) < F.col("_rate"))
        )
    return j.select(*cols)


def average_proposals(props: DataFrame, rule, with_loss: bool = False,
                      key: str = "feature") -> DataFrame:
    """Per token: ``occurrences`` and the mean of each proposed value (no truncation)."""
    b, c = rule.state_columns
    aggs = [
        F.count(F.lit(1)).alias("occurrences"),
        F.avg("weight").alias("weight"),
        F.avg(b).alias(b),
        F.avg(c).alias(c),
    ]
    if with_loss:
        aggs.append(F.sum("_loss").alias("_loss_sum"))
    return props.groupBy(key).agg(*aggs)


def truncate_model(model: DataFrame, threshold: float) -> DataFrame:
    """Rows with ``|weight| > threshold``, strictly; NaN weights go too."""
    w = F.col("weight")
    return model.where((F.abs(w) > F.lit(float(threshold))) & ~F.isnan(w))


@dataclass
class PassResult:
    model: DataFrame
    history: DataFrame  # one row: iteration, loss (NULL unless loss is tracked)


def run_pass(
    occ: DataFrame,
    model: DataFrame,
    rule,
    *,
    iteration: int = 1,
    broadcast: bool = True,
    admission: Optional[Admission] = None,
    with_loss: bool = False,
    key: str = "feature",
    frequent: Optional[DataFrame] = None,
) -> PassResult:
    """One materialized pass: the next (truncated) model and the pass's loss row.

    The pass runs as a single job whose result is written with a reliable
    checkpoint; the next model and the loss row are cheap reads of it.
    """
    props = proposals(
        occ, model, rule, iteration=iteration, admission=admission,
        with_loss=with_loss, broadcast=broadcast, key=key, frequent=frequent,
    )
    stats = average_proposals(props, rule, with_loss, key)
    kept = rule.keep(F.col("weight"))
    stats = stats.where(kept | F.col("_loss_sum").isNotNull() if with_loss else kept).checkpoint(eager=True)
    b, c = rule.state_columns
    next_model = stats.where(kept).select(key, "weight", b, c)
    if with_loss:
        # Only the bias token carries loss sums; every example has one bias.
        loss = F.max(F.col("_loss_sum") / F.col("occurrences"))
    else:
        loss = F.max(F.lit(None).cast("double"))
    history = stats.agg(loss.alias("loss")).select(
        F.lit(iteration).cast("int").alias("iteration"), "loss"
    )
    return PassResult(next_model, history)


class FitResult:
    """Final model and loss history of a fit; ``rows`` counts the model on first use."""

    def __init__(self, model: DataFrame, history: DataFrame):
        self.model = model
        self.history = history
        self._rows = None

    @property
    def rows(self) -> int:
        if self._rows is None:
            self._rows = self.model.count()
        return self._rows


#: Settings whose passes run together; more would make a token's row too wide.
SETTINGS_AT_ONCE = 8


def _loss_row(means: DataFrame, slot: int, iteration: int) -> DataFrame:
    """The history row of a pass, read from what it wrote."""
    loss = F.max(f"l{slot}") if f"l{slot}" in means.columns else F.max(F.lit(None).cast("double"))
    return means.agg(loss.alias("loss")).select(F.lit(iteration).cast("int").alias("iteration"), "loss")


def fit_many(encoded: DataFrame, settings: Sequence[Setting], num_partitions: Optional[int] = None,
             blocks: Optional[Blocks] = None) -> list[FitResult]:
    """Fit every setting over the same examples; the passes are shared.

    Equal to a ``fit`` for each setting, over the examples that meet its ``rows`` and without
    the tokens at the places ``without``.  Settings may differ in rule and in number of passes.
    ``blocks`` of the same examples, made with the settings' ``rows``, may be shared with other
    fits and with ``scoring.losses_of_many``; the caller then releases them.
    """
    checkpoint_root(encoded.sparkSession)
    shared = blocks or Blocks(encoded, [setting.rows for setting in settings if setting.rows is not None], num_partitions)
    conditions = [shared.number(setting.rows) for setting in settings]
    try:
        found = []
        for k in range(0, len(settings), SETTINGS_AT_ONCE):
            found += _fit_together(shared, settings[k : k + SETTINGS_AT_ONCE], conditions[k : k + SETTINGS_AT_ONCE])
        return found
    finally:
        if blocks is None:
            shared.release()


def _fit_together(blocks: Blocks, settings: Sequence[Setting], conditions: Sequence[Optional[int]]) -> list[FitResult]:
    live = list(range(len(settings)))
    models, histories, state = {}, {s: [] for s in live}, None
    for i in range(1, max(setting.rule.iterations for setting in settings) + 1):
        slots = [(settings[s].rule, conditions[s], settings[s].without, settings[s].rule.track_loss) for s in live]
        means = written(blocks.run(slots, state), "pass")
        for slot, s in enumerate(live):
            models[s] = slot_model(means, slot, settings[s].rule)
            if settings[s].rule.track_loss:
                histories[s].append(_loss_row(means, slot, i))
        going = {slot: settings[s].rule for slot, s in enumerate(live) if settings[s].rule.iterations > i}
        live = [live[slot] for slot in going]
        state = next_state(means, going)
    empty = blocks.examples.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    return [FitResult(models[s], reduce(DataFrame.unionByName, histories[s], empty)) for s in range(len(settings))]


def _fit_in_blocks(blocks: Blocks, rule, start_model: Optional[DataFrame], iterations: range, with_loss: bool, on_pass) -> FitResult:
    state = None if start_model is None else as_state(start_model, rule)
    history = blocks.examples.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    for i in iterations:
        means = written(blocks.run([(rule, None, (), with_loss)], state), "pass")
        model, row = slot_model(means, 0, rule), _loss_row(means, 0, i)
        if with_loss:
            history = history.unionByName(row)
        if on_pass is not None and on_pass(i, model, row):
            break
        state = next_state(means, {0: rule})
    return FitResult(model, history)


def fit(
    encoded: DataFrame,
    rule,
    start_model: Optional[DataFrame] = None,
    *,
    iterations: Optional[int] = None,
    admission: Optional[Admission] = None,
    track_loss: Optional[bool] = None,
    first_iteration: int = 1,
    on_pass: Optional[Callable[[int, DataFrame, DataFrame], Optional[bool]]] = None,
    occurrences: Optional[TrainingInput] = None,
    blocks: Optional[Blocks] = None,
    broadcast: Optional[bool] = None,
) -> FitResult:
    """Run passes of ``rule`` over encoded examples (``label, tokens``).

    Starts from ``start_model`` (default: empty) and runs passes
    ``first_iteration .. iterations`` (default ``rule.iterations``).
    ``on_pass(i, model, history_row)`` is called after each materialized
    pass, e.g. to persist it; training ends early if it returns True.

    Passes run over blocks of examples, which several fits may share: ``blocks``, which the caller
    then releases.  Admission is decided for each occurrence, so such fits run over
    occurrences instead, as do those that are given ``occurrences`` from ``prepare_training``
    or told how to join the model (``broadcast``, or a session that broadcasts no models at all).
    """
    spark = encoded.sparkSession
    checkpoint_root(spark)
    last = iterations if iterations is not None else rule.iterations
    with_loss = rule.track_loss if track_loss is None else track_loss
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    if first_iteration > last:
        model = start_model if start_model is not None else empty_model(spark, rule)
        return FitResult(model, history)
    joined = occurrences is not None or broadcast is not None or scoring.broadcast_row_limit(spark) == 0
    if admission is None and not joined:
        shared = blocks or Blocks(encoded, num_partitions=rule.num_partitions)
        try:
            return _fit_in_blocks(shared, rule, start_model, range(first_iteration, last + 1), with_loss, on_pass)
        finally:
            if blocks is None:
                shared.release()
    owned = occurrences is None
    data = prepare_training(encoded, rule.num_partitions) if owned else occurrences
    try:
        b, c = rule.state_columns
        small = data.small if broadcast is None else broadcast
        if start_model is None:
            model = spark.createDataFrame([], f"fid bigint, weight double, {b} double, {c} double")
        else:
            model = to_ids(start_model, data, rule)
        passes = []
        for i in range(first_iteration, last + 1):
            result = run_pass(data.occ, model, rule, iteration=i, broadcast=small, admission=admission,
                              with_loss=with_loss, key="fid", frequent=data.frequent)
            model = result.model
            passes.append(result.history)
            if on_pass is not None and on_pass(i, to_features(model, data, rule), result.history):
                break
    finally:
        if owned:
            data.unpersist()
    if with_loss:
        for h in passes:
            history = history.unionByName(h)
    return FitResult(to_features(model, data, rule), history)


def small_for_step(model: DataFrame) -> bool:
    """Whether a job that makes many single passes may broadcast this model for each."""
    return scoring.should_broadcast(model, most=STEP_BROADCAST_ROWS)


def step_in_blocks(blocks: Blocks, model: DataFrame, rule) -> DataFrame:
    """``step`` over blocks of examples: one query, to be written by the caller, that broadcasts no model."""
    return slot_model(blocks.run([(rule, None, (), False)], as_state(model, rule)), 0, rule)


def step(encoded: DataFrame, model: DataFrame, rule, admission: Optional[Admission] = None) -> DataFrame:
    """One pass from ``model``; features absent from the examples are dropped.

    From a small model a single pass needs neither a copy of the examples nor a vocabulary.
    """
    checkpoint_root(encoded.sparkSession)
    if admission is not None:
        occ = prepare_occurrences(encoded, rule.num_partitions)
        return run_pass(occ, model, rule, broadcast=scoring.should_broadcast(model), admission=admission).model
    places = row_lookup.place_count(encoded) if small_for_step(model) else None
    if places is not None:
        return slot_model(single_pass(encoded, places, model, rule), 0, rule)
    return fit(encoded, rule, model, iterations=1).model
