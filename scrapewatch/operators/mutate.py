"""Bulk changes to a managed table and reports on its edit log.

A managed table has the system columns ``id``, ``created_at`` and
``last_updated_at``; every other column that the edits carry can be changed, and
columns that they don't carry stay as they are. Edits arrive as a log
(``target_edits``) of inserts, updates and deletes; a form submitted twice is
an exact repeat with the same ``edit_id``. Mutations return the new table as
a DataFrame; storing it is ``sources.versions.write_table_version``.

Applying the log is set-based rather than row-by-row. Since inserts always get
fresh ids and a deleted id never comes back, the outcome for each id is:
deleted if any delete came after the row existed, otherwise the values of the
latest update after the row existed, otherwise unchanged. Those are plain
aggregates per id, combined map-side, so a target edited many times is no hot
spot.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from scrapewatch.functions.timeutil import ts_lit
from scrapewatch.operators.profile import editable_fields
from scrapewatch.operators.sequence import assign_ranks
from scrapewatch.schemas import EDIT_OPS


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


# ------------------------------------------------------------------ cleaning

def blank_to_null(df: DataFrame) -> list[Column]:
    """Form-artefact cleaning as columns: '' becomes NULL; zero or false in '*_id' columns becomes NULL."""
    out = []
    for f in df.schema.fields:
        c = _q(f.name)
        if isinstance(f.dataType, StringType):
            c = F.nullif(c, F.lit(""))
        if f.name.endswith("_id"):
            if isinstance(f.dataType, NumericType):
                c = F.when(c != 0, c)
            elif isinstance(f.dataType, BooleanType):
                c = F.when(c, c)
        out.append(c.alias(f.name))
    return out


def normalize_blanks(df: DataFrame) -> DataFrame:
    """'' becomes NULL in text columns (no trimming); 0, 0.0 or false in '*_id' columns becomes NULL."""
    return df.select(*blank_to_null(df))


def form_default(name: str, dtype) -> Column:
    """A NULL replaced by the edit form's class default."""
    c = _q(name)
    if isinstance(dtype, IntegralType):
        return F.coalesce(c, F.lit(0).cast(dtype))
    if isinstance(dtype, (DecimalType, FloatType, DoubleType)):
        return F.coalesce(c.cast("double"), F.lit(0.0))
    if isinstance(dtype, BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def edit_form_values(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Each record's editable values as the edit form fills them (class defaults for NULLs)."""
    return df.select(_q(id_column), *[form_default(f.name, f.dataType).alias(f.name) for f in editable_fields(df)])


def merge_changes(base: DataFrame, changes: DataFrame, key: str = "id", changed_at: str = "updated_at") -> DataFrame:
    """The table after merging one change per key that carries some of its columns.

    A change overwrites what it carries, NULLs included, when the record is older; an
    unknown key adds a record. '' in a change becomes NULL. All other columns stay.
    """
    text = {f.name for f in changes.schema.fields if isinstance(f.dataType, StringType)}
    new = changes.select(_q(key), F.struct(*[(F.nullif(_q(c), F.lit("")) if c in text else _q(c)).alias(c) for c in changes.columns]).alias("_new"))
    old = base.select(_q(key), F.struct(*[_q(c) for c in base.columns]).alias("_old"))
    newer = F.col(f"_old.{changed_at}").isNull() | (F.col(f"_old.{changed_at}") < F.col(f"_new.{changed_at}"))
    applies = F.col("_new").isNotNull() & (F.col("_old").isNull() | newer)
    merged = old.join(new, key, "full")
    return merged.select(
        *[(F.when(applies, F.col(f"_new.`{c}`")).otherwise(F.col(f"_old.`{c}`")) if c in changes.columns else F.col(f"_old.`{c}`")).alias(c) for c in base.columns]
    )


def latest_snapshots(history: DataFrame) -> DataFrame:
    """Per news scraper, its latest snapshot as a change of the status table."""
    known = history.where(F.col("scraper_id").isNotNull() & F.col("observed_at").isNotNull())
    last = F.max_by(F.struct("status", "failure_code", "observed_at"), F.struct("observed_at", "snapshot_id")).alias("s")
    return known.groupBy(F.col("scraper_id").alias("id")).agg(last).select("id", "s.status", "s.failure_code", F.col("s.observed_at").alias("updated_at"))


MERGE_SNAPSHOTS_SQL = """
WITH c AS (SELECT scraper_id AS id, MAX(observed_at) AS t, arg_max(snapshot_id, (observed_at, snapshot_id)) AS snap
           FROM news_status_history WHERE scraper_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY 1),
n AS (SELECT DISTINCT c.id, NULLIF(h.status, '') AS status, NULLIF(h.failure_code, '') AS failure_code, t FROM c JOIN news_status_history h ON h.snapshot_id = snap)
SELECT COALESCE(o.id, n.id) AS id, portal_url,
  CASE WHEN n.id IS NOT NULL AND (updated_at IS NULL OR updated_at < t) THEN n.status ELSE o.status END AS status,
  CASE WHEN n.id IS NOT NULL AND (updated_at IS NULL OR updated_at < t) THEN n.failure_code ELSE o.failure_code END AS failure_code,
  article_errors, CASE WHEN n.id IS NOT NULL AND (updated_at IS NULL OR updated_at < t) THEN t ELSE updated_at END AS updated_at
FROM news_status o FULL JOIN n ON o.id = n.id
"""


# ------------------------------------------------------------------ edit log

def _edit_order() -> list[Column]:
    return [F.col("edited_at"), F.col("edit_id")]


def distinct_edits(edits: DataFrame) -> DataFrame:
    """Each submitted edit once; repeats share their ``edit_id`` and every value."""
    return edits.dropDuplicates(["edit_id"])


def is_valid_edit() -> Column:
    op, target = F.col("op"), F.col("target_id")
    return (
        ((op == "insert") & target.isNull())
        | (op.isin("update", "delete") & target.isNotNull())
    ) & op.isin(*EDIT_OPS)


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) edits after dropping repeats."""
    once = distinct_edits(edits)
    valid = F.coalesce(is_valid_edit(), F.lit(False))
    return once.where(valid), once.where(~valid)


def _changed_columns(base: DataFrame, edits: DataFrame) -> dict[str, Column]:
    """The table's columns that edits carry, with blanks cleared."""
    names = [f.name for f in editable_fields(base) if f.name in edits.columns]
    return dict(zip(names, blank_to_null(edits.select(*[_q(n) for n in names])), strict=True))


def _max_id(base: DataFrame) -> Column:
    return F.coalesce(base.agg(F.max("id")).scalar(), F.lit(0))


def _new_rows(inserts: DataFrame, base: DataFrame, created_at: Column) -> DataFrame:
    """Inserts ranked by (edited_at, edit_id) become rows with ids ``max(id) + rank``.

    ``_born`` keeps the insert's place in the edit order, so later edits of the
    new id can be told from earlier ones.
    """
    values = _changed_columns(base, inserts).values()
    ranked = assign_ranks(inserts, _edit_order(), "_rank")
    return ranked.select(
        (_max_id(base) + F.col("_rank")).cast("bigint").alias("id"),
        *values,
        created_at.alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("last_updated_at"),
        F.struct(*_edit_order()).alias("_born"),
    )


def insert_records(base: DataFrame, edits: DataFrame, as_of: str | datetime) -> DataFrame:
    """Append every 'insert' edit (repeats included: each submitted form inserts).

    New ids are ``max(id) + n`` with ``n`` the 1-based rank in (edited_at,
    edit_id) order; ``created_at`` is ``as_of``; ``last_updated_at`` is NULL.
    """
    inserts = edits.where(F.col("op") == "insert")
    new_rows = _new_rows(inserts, base, ts_lit(as_of))
    return base.unionByName(new_rows.drop("_born"), allowMissingColumns=True).select(*[_q(c) for c in base.columns])


def latest_changes(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Per target id, the values of its latest update in (edited_at, edit_id) order."""
    changes = edits.where((F.col("op") == "update") & F.col("target_id").isNotNull())
    latest = F.max_by(F.struct(*_changed_columns(base, edits).values()), F.struct(*_edit_order()))
    return changes.groupBy(F.col("target_id").alias("id")).agg(latest.alias("_new"))


def _overwritten(base: DataFrame, changed: Column, carried: Iterable[str]) -> list[Column]:
    """The columns of ``base``; those ``carried`` come from the struct ``_new`` where ``changed``, NULLs included."""
    return [F.when(changed, F.col(f"_new.`{c}`")).otherwise(_q(c)).alias(c) if c in carried else _q(c) for c in base.columns]


def update_records(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest 'update' edit per id; system columns and unknown ids are untouched."""
    joined = base.join(latest_changes(base, edits), "id", "left")
    return joined.select(*_overwritten(base, F.col("_new").isNotNull(), _changed_columns(base, edits)))


def delete_records(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop every row named by a 'delete' edit."""
    ids = edits.where((F.col("op") == "delete") & F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id")
    ).distinct()
    return base.join(ids, "id", "left_anti")


def apply_edits(base: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the edit log into the table: (new version, quarantined edits).

    Repeats count once; invalid edits are quarantined; valid edits apply in
    (edited_at, edit_id) order with blanks cleared. Inserts get ids
    ``max(id) + rank`` among valid inserts and ``created_at = edited_at``. An
    update or delete only affects a row that exists at its time: original rows
    always, inserted rows after their insert.
    """
    valid, quarantined = split_edits(edits)
    new_rows = inserted_rows(base, valid)
    return with_outcomes(base, new_rows, valid), quarantined


def inserted_rows(base: DataFrame, valid: DataFrame) -> DataFrame:
    """The rows that valid inserts add to the table, with their place in the edit order as ``_born``."""
    return _new_rows(valid.where(F.col("op") == "insert"), base, F.col("edited_at"))


def with_outcomes(original: DataFrame, new_rows: DataFrame, valid: DataFrame) -> DataFrame:
    """Original and inserted rows after the valid updates and deletes that follow them."""
    original_rows = original.withColumn("_born", F.lit(None).cast("struct<edited_at:timestamp_ntz,edit_id:bigint>"))
    live = original_rows.unionByName(new_rows, allowMissingColumns=True)

    # The latest delete and update of a target decide, so its edits are one row before any join.
    carried = _changed_columns(original, valid)
    place = F.struct(*_edit_order())
    changes = valid.where(F.col("op").isin("update", "delete"))
    outcome = changes.groupBy(F.col("target_id").alias("id")).agg(
        F.max(F.when(F.col("op") == "delete", place)).alias("_deleted_at"),
        F.max(F.when(F.col("op") == "update", place)).alias("_updated_at"),
        F.max_by(F.when(F.col("op") == "update", F.struct(*carried.values())), F.when(F.col("op") == "update", place)).alias("_new"),
    )

    def follows(at: str) -> Column:
        """The edit exists and comes after the row's insert; original rows have none."""
        return F.coalesce(F.col(at).isNotNull() & (F.col("_born").isNull() | (F.col(at) > F.col("_born"))), F.lit(False))

    merged = live.join(outcome, "id", "left").where(~follows("_deleted_at"))
    return merged.select(*_overwritten(original, follows("_updated_at"), carried))


def target_versions(base: DataFrame, edits: DataFrame, columns: list[str]) -> DataFrame:
    """id, the ``columns``, from_day and to_day of each state in which a target ended a day.

    from_day is NULL for what stood before all edits; to_day, the first day that no longer ends
    so, is NULL for the latest state. Edits without a time are left out. A target has at most
    one row for each day on which it was edited, so one with very many edits stays small.
    """
    valid, _ = split_edits(edits.where(F.col("edited_at").isNotNull()))
    born = inserted_rows(base, valid)
    values = F.struct(*[_q(c) for c in columns]).alias("values")
    none = F.lit(None)
    births = base.select("id", none.cast("date").alias("day"), none.cast("struct<edited_at:timestamp_ntz,edit_id:bigint>").alias("place"), values)
    births = births.union(born.select("id", F.to_date("_born.edited_at"), "_born", values)).withColumn("deleted", F.lit(False))

    changes = valid.where(F.col("op").isin("update", "delete"))
    cleared = _changed_columns(base, valid)
    changes = changes.select(
        F.col("target_id").alias("id"), F.to_date("edited_at").alias("day"), F.struct(*_edit_order()).alias("place"), F.struct(*[cleared[c] for c in columns]).alias("values"), (F.col("op") == "delete").alias("deleted")
    )
    # Edits of an id that an insert only takes later do nothing.
    changes = changes.join(born.select("id", "_born"), "id", "left").where("_born IS NULL OR place > _born").drop("_born")
    states = births.withColumn("birth", F.lit(True)).union(changes.withColumn("birth", F.lit(False)))
    first = F.struct(F.col("place").isNotNull(), "place")
    states = states.groupBy("id", "day").agg(
        F.max_by("values", F.when(~F.col("deleted"), first)).alias("values"), F.max("deleted").alias("deleted"), F.max("birth").alias("birth")
    )
    by_day = Window.partitionBy("id").orderBy(F.asc_nulls_first("day"))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    dated = states.select(
        "id", "values", F.col("day").alias("from_day"), F.lead("day").over(by_day).alias("to_day"), F.max("deleted").over(so_far).alias("gone"), F.max("birth").over(so_far).alias("born")
    )
    return dated.where("born AND NOT gone").select("id", "values.*", "from_day", "to_day")


def apply_patches(base: DataFrame, patches: DataFrame) -> DataFrame:
    """The table after edits that each carry only the columns named in their ``fields``.

    Each column ends with the value of the last patch, by (patched_at, patch_id), that carries
    it, NULL included and blanks cleared. Other columns and rows stay as they are.
    """
    carried = _changed_columns(base, patches)
    place = F.struct("patched_at", "patch_id")
    # One row per target before the join, however often it was patched.
    latest = patches.where(F.col("target_id").isNotNull()).groupBy(F.col("target_id").alias("id")).agg(
        *[F.max_by(F.struct(value.alias("value")), F.when(F.array_contains("fields", name), place)).alias(f"_{name}") for name, value in carried.items()]
    )
    joined = base.join(latest, "id", "left")
    return joined.select(*[F.when(F.col(f"`_{c}`").isNotNull(), F.col(f"`_{c}`.value")).otherwise(_q(c)).alias(c) if c in carried else _q(c) for c in base.columns])


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id that differs: 'inserted', 'deleted' or 'updated' with the changed editable columns."""
    editable = [f.name for f in editable_fields(old) if f.name in new.columns]
    o = old.select("id", F.struct(*[_q(n) for n in editable]).alias("o"))
    n = new.select("id", F.struct(*[_q(n) for n in editable]).alias("n"))
    both = o.join(n, "id", "full_outer")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in editable]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("o").isNull(), "inserted").when(F.col("n").isNull(), "deleted").otherwise("updated")
    )
    labelled = both.select(
        "id",
        change.alias("change"),
        F.when(F.col("o").isNotNull() & F.col("n").isNotNull(), differing)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return labelled.where((F.col("change") != "updated") | (F.size("changed_columns") > 0))


# ------------------------------------------------------------------ reports

def target_edit_history(edits: DataFrame) -> DataFrame:
    """Per edited target: distinct edits, updates, deletes, other ops, first/last time and last op."""
    once = distinct_edits(edits).where(F.col("target_id").isNotNull())
    op = F.col("op")
    counted = once.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(op == "update").alias("updates"),
        F.count_if(op == "delete").alias("deletes"),
        F.min("edited_at").alias("first_edited_at"),
        F.max("edited_at").alias("last_edited_at"),
        F.max_by(F.struct(op.alias("op")), F.struct(*_edit_order())).alias("_last"),
    )
    return counted.select(
        "target_id",
        "edits",
        "updates",
        "deletes",
        (F.col("edits") - F.col("updates") - F.col("deletes")).alias("other_ops"),
        "first_edited_at",
        "last_edited_at",
        F.col("_last.op").alias("last_op"),
    )


TARGET_EDIT_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM target_edits WHERE target_id IS NOT NULL)
SELECT target_id, CAST(COUNT(*) AS BIGINT) AS edits,
  CAST(COUNT(*) FILTER (WHERE op = 'update') AS BIGINT) AS updates,
  CAST(COUNT(*) FILTER (WHERE op = 'delete') AS BIGINT) AS deletes,
  CAST(COUNT(*) - COUNT(*) FILTER (WHERE op = 'update') - COUNT(*) FILTER (WHERE op = 'delete') AS BIGINT) AS other_ops,
  MIN(edited_at) AS first_edited_at, MAX(edited_at) AS last_edited_at,
  arg_max(op, (edited_at, edit_id)) AS last_op
FROM e GROUP BY target_id
"""


def owner_target_summary(targets: DataFrame) -> DataFrame:
    """Per owner (0 counts as no owner, one NULL row): targets, active, platforms and total quota."""
    owner = F.when(F.col("owner_id") != 0, F.col("owner_id")).alias("owner_id")
    return targets.groupBy(owner).agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_distinct("platform").alias("platforms"),
        F.sum("daily_quota").alias("total_quota"),
    )


OWNER_TARGET_SUMMARY_SQL = """
SELECT CASE WHEN owner_id <> 0 THEN owner_id END AS owner_id, CAST(COUNT(*) AS BIGINT) AS targets,
       CAST(COUNT(*) FILTER (WHERE is_active) AS BIGINT) AS active,
       CAST(COUNT(DISTINCT platform) AS BIGINT) AS platforms,
       CAST(SUM(daily_quota) AS DECIMAL(22, 2)) AS total_quota
FROM scrape_targets GROUP BY 1
"""


def target_quality_report(targets: DataFrame) -> DataFrame:
    """Per platform value: targets with blank names, missing URLs or owners, inactive or never checked."""
    name, url, owner = F.col("name"), F.col("target_url"), F.col("owner_id")
    return targets.groupBy("platform").agg(
        F.count(F.lit(1)).alias("targets"),
        F.count_if(name.isNull() | name.rlike(r"\A[ \t\r\n]*\z")).alias("blank_name"),
        F.count_if(url.isNull() | (url == "")).alias("no_url"),
        F.count_if(owner.isNull() | (owner == 0)).alias("no_owner"),
        F.count_if(~F.coalesce(F.col("is_active"), F.lit(False))).alias("inactive"),
        F.count_if(F.col("checked_at").isNull()).alias("never_checked"),
    )


TARGET_QUALITY_REPORT_SQL = """
SELECT platform, CAST(COUNT(*) AS BIGINT) AS targets,
  CAST(COUNT(*) FILTER (WHERE name IS NULL OR regexp_full_match(name, '[ \\t\\r\\n]*')) AS BIGINT) AS blank_name,
  CAST(COUNT(*) FILTER (WHERE target_url IS NULL OR target_url = '') AS BIGINT) AS no_url,
  CAST(COUNT(*) FILTER (WHERE owner_id IS NULL OR owner_id = 0) AS BIGINT) AS no_owner,
  CAST(COUNT(*) FILTER (WHERE NOT COALESCE(is_active, false)) AS BIGINT) AS inactive,
  CAST(COUNT(*) FILTER (WHERE checked_at IS NULL) AS BIGINT) AS never_checked
FROM scrape_targets GROUP BY platform
"""

DELETE_RECORDS_SQL = """
SELECT * FROM scrape_targets
WHERE id NOT IN (SELECT target_id FROM target_edits WHERE op = 'delete' AND target_id IS NOT NULL)
"""

NORMALIZE_BLANKS_SQL = """
SELECT id, NULLIF(name, '') AS name, NULLIF(platform, '') AS platform, NULLIF(target_url, '') AS target_url,
       CASE WHEN owner_id <> 0 THEN owner_id END AS owner_id, priority, daily_quota, weight, is_active,
       start_date, NULLIF(notes, '') AS notes, checked_at, created_at, last_updated_at
FROM scrape_targets
"""

EDIT_FORM_VALUES_SQL = """
SELECT id, COALESCE(name, '') AS name, COALESCE(platform, '') AS platform, COALESCE(target_url, '') AS target_url,
       COALESCE(owner_id, 0) AS owner_id, COALESCE(priority, 0) AS priority,
       COALESCE(CAST(daily_quota AS DOUBLE), 0.0) AS daily_quota, COALESCE(weight, 0.0) AS weight,
       COALESCE(is_active, false) AS is_active, start_date, COALESCE(notes, '') AS notes,
       CAST(checked_at AS DATE) AS checked_at
FROM scrape_targets
"""

UPDATE_RECORDS_SQL = """
WITH c AS (
  SELECT target_id, arg_max({{'name': NULLIF(name, ''), 'platform': NULLIF(platform, ''),
      'target_url': NULLIF(target_url, ''), 'owner_id': CASE WHEN owner_id <> 0 THEN owner_id END,
      'priority': priority, 'daily_quota': daily_quota, 'weight': weight, 'is_active': is_active,
      'start_date': start_date, 'notes': NULLIF(notes, ''), 'checked_at': checked_at}}, (edited_at, edit_id)) AS v
  FROM target_edits WHERE op = 'update' AND target_id IS NOT NULL GROUP BY target_id)
SELECT t.id,
  CASE WHEN c.target_id IS NULL THEN t.name ELSE c.v.name END AS name,
  CASE WHEN c.target_id IS NULL THEN t.platform ELSE c.v.platform END AS platform,
  CASE WHEN c.target_id IS NULL THEN t.target_url ELSE c.v.target_url END AS target_url,
  CASE WHEN c.target_id IS NULL THEN t.owner_id ELSE c.v.owner_id END AS owner_id,
  CASE WHEN c.target_id IS NULL THEN t.priority ELSE c.v.priority END AS priority,
  CASE WHEN c.target_id IS NULL THEN t.daily_quota ELSE c.v.daily_quota END AS daily_quota,
  CASE WHEN c.target_id IS NULL THEN t.weight ELSE c.v.weight END AS weight,
  CASE WHEN c.target_id IS NULL THEN t.is_active ELSE c.v.is_active END AS is_active,
  CASE WHEN c.target_id IS NULL THEN t.start_date ELSE c.v.start_date END AS start_date,
  CASE WHEN c.target_id IS NULL THEN t.notes ELSE c.v.notes END AS notes,
  CASE WHEN c.target_id IS NULL THEN t.checked_at ELSE c.v.checked_at END AS checked_at,
  t.created_at, t.last_updated_at
FROM scrape_targets t LEFT JOIN c ON c.target_id = t.id
"""

APPLY_PATCHES_SQL = """
WITH c AS (SELECT target_id, patched_at, patch_id, UNNEST(fields) AS field, name, platform, target_url, owner_id, priority, daily_quota, weight, is_active, start_date, notes, checked_at
           FROM target_patches WHERE target_id IS NOT NULL),
l AS (SELECT target_id,
        arg_max({'v': NULLIF(name, '')}, (patched_at, patch_id)) FILTER (WHERE field = 'name') AS name,
        arg_max({'v': NULLIF(platform, '')}, (patched_at, patch_id)) FILTER (WHERE field = 'platform') AS platform,
        arg_max({'v': NULLIF(target_url, '')}, (patched_at, patch_id)) FILTER (WHERE field = 'target_url') AS target_url,
        arg_max({'v': NULLIF(owner_id, 0)}, (patched_at, patch_id)) FILTER (WHERE field = 'owner_id') AS owner_id,
        arg_max({'v': priority}, (patched_at, patch_id)) FILTER (WHERE field = 'priority') AS priority,
        arg_max({'v': daily_quota}, (patched_at, patch_id)) FILTER (WHERE field = 'daily_quota') AS daily_quota,
        arg_max({'v': weight}, (patched_at, patch_id)) FILTER (WHERE field = 'weight') AS weight,
        arg_max({'v': is_active}, (patched_at, patch_id)) FILTER (WHERE field = 'is_active') AS is_active,
        arg_max({'v': start_date}, (patched_at, patch_id)) FILTER (WHERE field = 'start_date') AS start_date,
        arg_max({'v': NULLIF(notes, '')}, (patched_at, patch_id)) FILTER (WHERE field = 'notes') AS notes,
        arg_max({'v': checked_at}, (patched_at, patch_id)) FILTER (WHERE field = 'checked_at') AS checked_at
      FROM c GROUP BY target_id)
SELECT t.id,
  CASE WHEN l.name IS NULL THEN t.name ELSE l.name.v END AS name,
  CASE WHEN l.platform IS NULL THEN t.platform ELSE l.platform.v END AS platform,
  CASE WHEN l.target_url IS NULL THEN t.target_url ELSE l.target_url.v END AS target_url,
  CASE WHEN l.owner_id IS NULL THEN t.owner_id ELSE l.owner_id.v END AS owner_id,
  CASE WHEN l.priority IS NULL THEN t.priority ELSE l.priority.v END AS priority,
  CASE WHEN l.daily_quota IS NULL THEN t.daily_quota ELSE l.daily_quota.v END AS daily_quota,
  CASE WHEN l.weight IS NULL THEN t.weight ELSE l.weight.v END AS weight,
  CASE WHEN l.is_active IS NULL THEN t.is_active ELSE l.is_active.v END AS is_active,
  CASE WHEN l.start_date IS NULL THEN t.start_date ELSE l.start_date.v END AS start_date,
  CASE WHEN l.notes IS NULL THEN t.notes ELSE l.notes.v END AS notes,
  CASE WHEN l.checked_at IS NULL THEN t.checked_at ELSE l.checked_at.v END AS checked_at,
  t.created_at, t.last_updated_at
FROM scrape_targets t LEFT JOIN l ON l.target_id = t.id
"""
