"""Apply a batch of insert / update / delete requests to a keyed table.

Requests apply one at a time in ``op_seq`` order, with form-level checks
(action, key, value conversion, allowed values) that need no state, and
database-level checks that depend on the table at that moment (duplicate
key on insert, unknown reference, delete of a referenced row).

The only state a request can observe is whether its key is present, and
that flips only through two kinds of events:

* an insert with a known reference sets "present" (if the key was
  present the insert is refused, and the key stays present);
* a delete of an unreferenced key sets "absent" (if it was absent the
  delete is a no-op, and the key stays absent).

Every other request leaves presence unchanged. So "present before request
i" is the value of the last such setting event before i, or the initial
presence; a running ``last(..., ignorenulls)`` over the requests of one
key, ordered by op_seq, computes it without any sequential loop (split
into op_seq chunks so a hot key spreads over many tasks). The
final row of a key is its last applied insert (or its stored row),
overlaid column by column with the last applied update that sets each
column. Untouched keys never leave the stored table except through one
anti join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pantry.functions.parsing import parse_int
from pantry.operators.lookups import flag_known
from pantry.session import new_work_dir
from pantry.sources.files import write_table

ACTIONS = ("insert", "update", "delete")
CHUNK_SIZE = 100_000  # op_seq values per chunk in the presence scan
REASONS = ("bad_action", "bad_key", "bad_value", "bad_domain", "duplicate_key", "orphan_reference", "referenced")


@dataclass
class ChangeSpec:
    """How the text of a change batch maps onto one keyed table.

    ``converters`` turn text into a column's type (NULL = refused);
    columns without one are kept as text. ``violations`` say, for a typed
    non-NULL value, whether the form refuses it. ``references`` map a
    column to the frame of the keys it must match when non-NULL.
    ``referenced_keys`` holds key values that block a delete.
    """

    key: str
    columns: list[str]
    converters: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    violations: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    references: dict[str, DataFrame] = field(default_factory=dict)
    referenced_keys: DataFrame | None = None


def uses(column: str) -> Column:
    """Does the request supply ``column``? Inserts use all, updates their set_columns."""
    return (
        F.when(F.col("action") == "insert", F.lit(True))
        .when(F.col("action") == "update", F.coalesce(F.array_contains("set_columns", column), F.lit(False)))
        .otherwise(F.lit(False))
    )


def typed_changes(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Requests with typed values and the form-level (stateless) refusal reason."""
    typed_cols = [
        (spec.converters[c](F.col(c)) if c in spec.converters else F.col(c)).alias(c) for c in spec.columns
    ]
    typed = changes.select(
        "op_seq",
        "action",
        "set_columns",
        parse_int(spec.key).alias(spec.key),
        *typed_cols,
        *[F.col(c).alias(f"_text_{c}") for c in spec.converters],
    )
    bad_value = F.lit(False)
    for c in spec.converters:
        bad_value = bad_value | (uses(c) & F.col(f"_text_{c}").isNotNull() & F.col(c).isNull())
    bad_domain = F.lit(False)
    for c, rule in spec.violations.items():
        bad_domain = bad_domain | (uses(c) & F.col(c).isNotNull() & rule(F.col(c)))
    reason = (
        F.when(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)), "bad_action")
        .when(F.col(spec.key).isNull(), "bad_key")
        .when(bad_value, "bad_value")
        .when(bad_domain, "bad_domain")
    )
    return typed.withColumn("form_reason", reason).drop(*[f"_text_{c}" for c in spec.converters])


def with_last_setter(ev: DataFrame, key: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Add ``_before``: the last non-NULL ``_setter`` of the same key at a smaller op_seq.

    A window over all requests of one key would put a key that holds a
    third of the batch into one task. Requests are therefore cut into
    chunks of ``chunk_size`` consecutive op_seq values (op_seq is unique,
    so a chunk never holds more requests than that): a running window
    inside each (key, chunk) gives the local answer, and a per-(key, chunk)
    summary, one row per chunk and so at most batch size / chunk_size rows
    per key, carries in the last setter of earlier chunks.
    """
    chunked = ev.withColumn("_chunk", F.floor(F.col("op_seq") / chunk_size))
    inside = Window.partitionBy(key, "_chunk").orderBy("op_seq").rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_local", F.last("_setter", ignorenulls=True).over(inside))
    summaries = chunked.groupBy(key, "_chunk").agg(
        F.max_by(F.col("_setter"), F.when(F.col("_setter").isNotNull(), F.col("op_seq"))).alias("_chunk_last")
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summaries.select(
        F.col(key).alias("_ck"),
        F.col("_chunk").alias("_cc"),
        F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"),
    )
    joined = chunked.join(
        carry, on=[chunked[key].eqNullSafe(F.col("_ck")), chunked["_chunk"] == F.col("_cc")], how="left"
    )
    return joined.withColumn("_before", F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_chunk", "_local", "_carry", "_ck", "_cc"
    )


def evaluate_changes(changes: DataFrame, table: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Every request with ``reason`` (NULL = not refused) and ``applied``.

    ``applied`` is true when the request changed the table; updates and
    deletes of absent keys are neither refused nor applied. Only the keys of
    ``table`` are read, so it may repeat rows. The requests are written with
    what was looked up for them, since several later steps read them.
    """
    key = spec.key
    typed = typed_changes(changes, spec)
    ev = flag_known(typed, key, table.select(key), "_present0", wanted=typed)
    orphan = F.lit(False)
    for i, (column, keys) in enumerate(spec.references.items()):
        ev = flag_known(ev, column, keys, f"_known{i}", wanted=typed)
        orphan = orphan | (uses(column) & F.col(column).isNotNull() & ~F.col(f"_known{i}"))
    if spec.referenced_keys is not None:
        ev = flag_known(ev, key, spec.referenced_keys, "_referenced", wanted=typed)
    else:
        ev = ev.withColumn("_referenced", F.lit(False))
    ev = write_table(ev.withColumn("_orphan", orphan), new_work_dir(ev.sparkSession, "change-lookups"))

    ok = F.col("form_reason").isNull()
    act = F.col("action")
    # Presence set by this request (NULL = leaves presence as it was).
    setter = F.when(ok & (act == "insert") & ~F.col("_orphan"), F.lit(True)).when(
        ok & (act == "delete") & ~F.col("_referenced"), F.lit(False)
    )
    ev = with_last_setter(ev.withColumn("_setter", setter), key)
    ev = ev.withColumn("present_before", F.coalesce(F.col("_before"), F.col("_present0")))
    present = F.col("present_before")
    state_reason = (
        F.when((act == "insert") & present, "duplicate_key")
        .when((act == "insert") & F.col("_orphan"), "orphan_reference")
        .when((act == "update") & present & F.col("_orphan"), "orphan_reference")
        .when((act == "delete") & present & F.col("_referenced"), "referenced")
    )
    reason = F.coalesce(F.col("form_reason"), F.when(F.col(key).isNotNull(), state_reason))
    ev = ev.withColumn("reason", reason)
    applied = F.col("reason").isNull() & (
        (act == "insert") | (((act == "update") | (act == "delete")) & present)
    )
    return ev.withColumn("applied", applied)


def apply_evaluated(evaluated: DataFrame, table: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The table after the applied requests, one row per present key."""
    key, cols = spec.key, spec.columns
    act = F.col("action")
    applied = evaluated.where(F.col("applied"))
    is_insert = act == "insert"
    setter_seq = F.when(is_insert | (act == "delete"), F.col("op_seq"))  # requests that set presence
    insert_seq = F.when(is_insert, F.col("op_seq"))
    per_key = applied.groupBy(key).agg(
        F.max_by(is_insert, setter_seq).alias("_last_set"),  # present after an insert, absent after a delete
        F.max(insert_seq).alias("_base_seq"),
        F.max_by(F.struct(*cols), insert_seq).alias("_base"),
        *[
            F.max_by(F.struct(F.col(c).alias("v"), F.col("op_seq").alias("s")),
                     F.when((act == "update") & uses(c), F.col("op_seq"))).alias(f"_upd_{c}")
            for c in cols
        ],
    )
    # Stored rows of touched keys, used when no insert replaced them.
    stored = table.join(per_key.select(key), on=key, how="left_semi").select(
        key, F.struct(*cols).alias("_stored")
    )
    merged = per_key.join(stored, on=key, how="left")
    present = F.coalesce(F.col("_last_set"), F.col("_stored").isNotNull())
    base_seq = F.coalesce(F.col("_base_seq"), F.lit(-(2**62)))
    final_cols = []
    for c in cols:
        base_value = F.when(F.col("_base_seq").isNotNull(), F.col(f"_base.{c}")).otherwise(F.col(f"_stored.{c}"))
        upd = F.col(f"_upd_{c}")
        final_cols.append(F.when(upd.isNotNull() & (upd["s"] > base_seq), upd["v"]).otherwise(base_value).alias(c))
    new_rows = merged.where(present).select(key, *final_cols)
    untouched = table.join(per_key.select(key), on=key, how="left_anti")
    return untouched.select(key, *cols).unionByName(new_rows)
