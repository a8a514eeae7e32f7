"""Every derived relation of the catalogue, defined once over the raw crawl tables.

``Catalogue(spark, root)`` builds lazy DataFrames; nothing runs until a job writes or
collects.  Raw bodies are parsed once with a narrow schema, validated, trimmed to ids, and
the latest valid document per id becomes the current state.  Dimensions, bridges and the
fan-out fact derive from the current documents; marts use the bridges directly instead of
de-duplicating the fan-out.

With ``materialize=True`` the parsed bodies and the current documents are stored, so the many
relations that start from them share one copy; the documents are also landed as JSON.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestmart.functions.jsontext import is_json_object, with_parsed
from nestmart.functions.urls import last_numeric_id, resource_of
from nestmart.operators.flatten import flatten_array, flatten_path
from nestmart.operators.latest import latest_by_key
from nestmart.sources.landing import read_documents, write_documents
from nestmart.sources.raw import read_raw
from nestmart.sources.tables import write_table
from nestmart.workspace import Workspace, checkpoint_dir, replace_mode

# Fields of a creature response that the catalogue reads; everything else is skipped.
CREATURE_BODY = (
    "struct<name: string, species: struct<url: string>,"
    " moves: array<struct<move: struct<url: string>>>,"
    " types: array<struct<type: struct<url: string>>>,"
    " stats: array<struct<base_stat: string, stat: struct<name: string, url: string>>>,"
    " past_types: array<struct<generation: struct<url: string>,"
    " types: array<struct<type: struct<url: string>>>>>>"
)
GENERATION_BODY = "struct<name: string, member_species: array<struct<name: string, url: string>>>"
LISTING_BODY = (
    "struct<count: string, next: string, previous: string,"
    " results: array<struct<name: string, url: string>>>"
)

METRIC_TYPE = "struct<metric_id: bigint, metric_name: string, value: bigint>"
HISTORY_TYPE = "struct<era_id: bigint, category_ids: array<bigint>>"
FAMILY_TYPE = "struct<family_id: bigint, family_name: string>"

CREATURE_DOC_SCHEMA = (
    "entity_id bigint, fetched_at timestamp, entity_name string, family_id bigint,"
    " tag_ids array<bigint>, category_ids array<bigint>,"
    f" metrics array<{METRIC_TYPE}>, history array<{HISTORY_TYPE}>,"
    " file_name string, line_no int"
)
GENERATION_DOC_SCHEMA = (
    f"era_id bigint, fetched_at timestamp, era_name string, families array<{FAMILY_TYPE}>,"
    " file_name string, line_no int"
)
CURRENT_CREATURE_COLUMNS = [
    "entity_id", "fetched_at", "entity_name", "family_id",
    "tag_ids", "category_ids", "metrics", "history",
]
CONTENT_COLUMNS = ["entity_name", "family_id", "tag_ids", "category_ids", "metrics", "history"]
DOC_ORDER = ["fetched_at", "file_name", "line_no"]


# Landing files that may be staged: ``landing/<resource>/dt=<date>/<name>.jsonl``.
LANDING_FILE_PATTERN = r"^landing/([^/]+)/dt=[^/]+/[^/]+\.jsonl$"


def _empty(array_type: str) -> Column:
    return F.array().cast(f"array<{array_type}>")


def _ids(array: Column, url) -> Column:
    return F.coalesce(F.transform(array, lambda e: last_numeric_id(url(e))), _empty("bigint"))


def validate_creature_rows(rows: DataFrame) -> DataFrame:
    """Parse each fetch row once and give it ``reason``: NULL when it passes.

    Reasons, first that applies: ``partial_file``, ``no_id``, ``http_error``, ``no_body``,
    ``unparsable``, ``no_name``.
    """
    parsed = with_parsed(rows, "body", CREATURE_BODY, "_doc")
    reason = (
        F.when(~F.col("file_name").endswith(".jsonl"), "partial_file")
        .when(last_numeric_id("url").isNull(), "no_id")
        .when(F.col("status").isNull() | (F.col("status") != 200), "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("_doc").isNull(), "unparsable")
        .when(F.col("_doc.name").isNull(), "no_name")
    )
    return parsed.withColumn("reason", reason)


def trim_creatures(validated: DataFrame) -> DataFrame:
    """Reduce passing rows to ids: one trimmed document per fetch row (copies kept)."""
    d = F.col("_doc")
    metrics = F.transform(
        d["stats"],
        lambda s: F.struct(
            last_numeric_id(s["stat"]["url"]).alias("metric_id"),
            s["stat"]["name"].alias("metric_name"),
            s["base_stat"].try_cast("bigint").alias("value"),
        ),
    )
    history = F.transform(
        d["past_types"],
        lambda h: F.struct(
            last_numeric_id(h["generation"]["url"]).alias("era_id"),
            _ids(h["types"], lambda t: t["type"]["url"]).alias("category_ids"),
        ),
    )
    return validated.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        last_numeric_id("url").alias("entity_id"),
        "fetched_at",
        d["name"].alias("entity_name"),
        last_numeric_id(d["species"]["url"]).alias("family_id"),
        _ids(d["moves"], lambda m: m["move"]["url"]).alias("tag_ids"),
        _ids(d["types"], lambda t: t["type"]["url"]).alias("category_ids"),
        F.coalesce(metrics, _empty(METRIC_TYPE)).alias("metrics"),
        F.coalesce(history, _empty(HISTORY_TYPE)).alias("history"),
    )


def trim_generations(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid era responses reduced to id, name and debuting families (copies kept).

    ``keep`` names raw columns to carry along.
    """
    parsed = with_parsed(rows, "body", GENERATION_BODY, "_doc")
    ok = (
        F.col("file_name").endswith(".jsonl")
        & (F.col("status") == 200)
        & F.col("body").isNotNull()
        & F.col("_doc").isNotNull()
    )
    families = F.transform(
        F.col("_doc.member_species"),
        lambda s: F.struct(last_numeric_id(s["url"]).alias("family_id"), s["name"].alias("family_name")),
    )
    return parsed.filter(F.coalesce(ok, F.lit(False))).select(
        "file_name",
        "line_no",
        last_numeric_id("url").alias("era_id"),
        "fetched_at",
        F.col("_doc.name").alias("era_name"),
        F.coalesce(families, _empty(FAMILY_TYPE)).alias("families"),
        *keep,
    )


def parse_listings(rows: DataFrame) -> DataFrame:
    """Successful listing pages with their resource and parsed body (``page``)."""
    parsed = with_parsed(rows, "body", LISTING_BODY, "page")
    ok = (F.col("status") == 200) & F.col("body").isNotNull() & F.col("page").isNotNull()
    return parsed.filter(F.coalesce(ok, F.lit(False))).withColumn("resource", resource_of("page_url"))


class Catalogue:
    """Lazy relations over the raw tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str, materialize: bool = False,
                 workspace: Workspace | None = None):
        self.spark = spark
        self.root = root
        self.materialize = materialize
        self._workspace = workspace

    @property
    def workspace(self) -> Workspace:
        if self._workspace is None:
            self._workspace = Workspace.of(self.spark)
        return self._workspace

    # -- raw tables -------------------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    # -- creature fetches -------------------------------------------------------------
    @cached_property
    def deduped_creature_rows(self) -> DataFrame:
        """Rows of complete landing files, one per (file_name, line_no)."""
        rows = self.raw("creature_fetches").filter(F.col("file_name").endswith(".jsonl"))
        return rows.dropDuplicates(["file_name", "line_no"]).select(
            "file_name", "line_no", "url", "fetched_at", "status", "body"
        )

    @cached_property
    def validated_creatures(self) -> DataFrame:
        """Every fetch row with its reason and parsed body; stored when materializing.

        Quarantine and trimming then read the one parse.  Only rejected rows keep their raw body.
        """
        rows = validate_creature_rows(self.raw("creature_fetches"))
        if not self.materialize:
            return rows
        kept = rows.withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
        return write_table(kept, self.workspace.fresh("tables", "parsed_creature_fetches"))

    @cached_property
    def quarantined_creatures(self) -> DataFrame:
        bad = self.validated_creatures.filter(F.col("reason").isNotNull())
        return bad.select("file_name", "line_no", "url", "reason", "status", "body").dropDuplicates(
            ["file_name", "line_no"]
        )

    @cached_property
    def trimmed_creature_copies(self) -> DataFrame:
        """Trimmed documents with repeated loads still in; fine for idempotent aggregates."""
        return trim_creatures(self.validated_creatures)

    @cached_property
    def trimmed_creatures(self) -> DataFrame:
        """One trimmed document per distinct (file_name, line_no).

        De-duplication happens after trimming, so the shuffle moves ids, not bodies.
        """
        return self.trimmed_creature_copies.dropDuplicates(["file_name", "line_no"])

    @cached_property
    def current_creature_docs(self) -> DataFrame:
        """Latest valid document per entity, keeping the fetch position for later upserts.

        Computed once and stored: landed as JSON when materializing, else checkpointed to
        the shared checkpoint folder.  Every dimension, bridge and mart reads it, and each
        would otherwise parse the raw bodies again, because each prunes the parse to the
        fields it needs and so no two plans share the work.
        """
        latest = latest_by_key(self.trimmed_creature_copies, "entity_id", DOC_ORDER)
        if not self.materialize:
            return self._stored(latest)
        return self.land_current_creatures(latest)

    def _stored(self, df: DataFrame) -> DataFrame:
        checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    def land_current_creatures(self, latest: DataFrame) -> DataFrame:
        """Land the documents as JSON for others; later steps scan a typed copy."""
        typed = write_table(latest, self.workspace.fresh("tables", "current_creatures"))
        write_documents(typed, self.workspace.fresh("landing", "current_creatures"))
        return typed

    @cached_property
    def current_creatures(self) -> DataFrame:
        return self.current_creature_docs.select(*CURRENT_CREATURE_COLUMNS)

    # -- generation fetches -----------------------------------------------------------
    @cached_property
    def trimmed_generations(self) -> DataFrame:
        return trim_generations(self.raw("generation_fetches")).dropDuplicates(["file_name", "line_no"])

    @cached_property
    def current_generation_docs(self) -> DataFrame:
        latest = latest_by_key(trim_generations(self.raw("generation_fetches")), "era_id", DOC_ORDER)
        if not self.materialize:
            # The era fetches do not grow with the catalogue; re-reading them is cheap.
            return latest
        path = write_documents(latest, self.workspace.fresh("landing", "current_generations"))
        return read_documents(self.spark, path, GENERATION_DOC_SCHEMA)

    @cached_property
    def current_generations(self) -> DataFrame:
        return self.current_generation_docs.select("era_id", "fetched_at", "era_name", "families")

    # -- listings ---------------------------------------------------------------------
    @cached_property
    def listings(self) -> DataFrame:
        return parse_listings(self.raw("listing_fetches"))

    @cached_property
    def name_lists(self) -> DataFrame:
        """Latest type and move listing, one row per listed element: resource, id, name."""
        pages = self.listings.filter(F.col("resource").isin("type", "move"))
        latest = latest_by_key(
            pages.select("resource", "fetched_at", "page_url", "page"), "resource", ["fetched_at", "page_url"]
        )
        items = latest.select("resource", F.explode("page.results").alias("item"))
        out = items.select(
            "resource",
            last_numeric_id(F.col("item.url")).alias("id"),
            F.col("item.name").alias("name"),
        )
        if not self.materialize:
            return out
        path = self.workspace.landing("name_lists")
        out.write.mode(replace_mode(self.spark, path)).partitionBy("resource").parquet(path)
        return self.spark.read.parquet(path).select("resource", "id", "name")

    # -- dimensions -------------------------------------------------------------------
    @cached_property
    def dim_era(self) -> DataFrame:
        return self.current_generations.select("era_id", "era_name")

    @cached_property
    def dim_family(self) -> DataFrame:
        fam = flatten_array(self.current_generations, "families", "f")
        return fam.select(F.col("f.family_id").alias("family_id"), F.col("f.family_name").alias("family_name"))

    @cached_property
    def dim_tag(self) -> DataFrame:
        rows = self.name_lists.filter(F.col("resource") == "move")
        return rows.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"))

    @cached_property
    def dim_category(self) -> DataFrame:
        rows = self.name_lists.filter(F.col("resource") == "type")
        return rows.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))

    @cached_property
    def dim_entity(self) -> DataFrame:
        return self.current_creatures.select("entity_id", "entity_name")

    @cached_property
    def dim_metric(self) -> DataFrame:
        m = flatten_array(self.current_creatures, "metrics", "m")
        return m.select(
            F.col("m.metric_id").alias("metric_id"), F.col("m.metric_name").alias("metric_name")
        ).distinct()

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_era": self.dim_era,
            "dim_family": self.dim_family,
            "dim_tag": self.dim_tag,
            "dim_category": self.dim_category,
            "dim_entity": self.dim_entity,
            "dim_metric": self.dim_metric,
        }

    # -- bridges ----------------------------------------------------------------------
    @cached_property
    def bridge_era_family(self) -> DataFrame:
        fam = flatten_array(self.current_generations, "families", "f", keep=["era_id"])
        return fam.select("era_id", F.col("f.family_id").alias("family_id"))

    @cached_property
    def bridge_entity_family(self) -> DataFrame:
        return self.current_creatures.select("entity_id", "family_id")

    @cached_property
    def bridge_entity_tag(self) -> DataFrame:
        return entity_tags(self.current_creatures)

    @cached_property
    def bridge_entity_category(self) -> DataFrame:
        return entity_categories(self.current_creatures)

    @cached_property
    def bridge_entity_history(self) -> DataFrame:
        return entity_history(self.current_creatures)

    @cached_property
    def bridge_entity_metric(self) -> DataFrame:
        return entity_metrics(self.current_creatures)

    # -- the fan-out fact -------------------------------------------------------------
    @cached_property
    def lone_families(self) -> DataFrame:
        """Era rows of listed families that no current creature belongs to (``era_id``)."""
        used = self.bridge_entity_family.select(F.col("family_id").alias("_used")).filter(
            F.col("_used").isNotNull()
        ).distinct()
        era = self.bridge_era_family
        return era.join(used, era["family_id"] == used["_used"], "left_anti").select("era_id")

    def entity_values(self, array_col: str, out: str) -> DataFrame:
        """Distinct ``(entity_id, out)`` of the fan-out fact for one list of the documents.

        In the fact a creature pairs with each element of its list, or with one NULL when the
        list is empty, and a listed family without creatures adds one pair of NULLs.  The
        pairs therefore come from the documents alone, without any join.
        """
        own = self.current_creatures.select("entity_id", F.explode_outer(array_col).alias(out))
        lone = self.lone_families.select(
            F.lit(None).cast("bigint").alias("entity_id"), F.lit(None).alias(out)
        ).distinct()
        return own.unionByName(lone.select("entity_id", F.col(out).cast(own.schema[out].dataType))).distinct()

    def fact(self, tags: bool = True, categories: bool = True, history: bool = True,
             metrics: bool = True) -> DataFrame:
        """The fan-out fact, or its projection onto fewer relations.

        A creature's row is repeated for every debut era of its family, and then for every
        element of each of its lists, or once with NULL for an empty one.  All lists are in the
        creature's own document, so only the small table of eras is joined.  A listed family
        without creatures adds a row with nothing but its era.

        Every relation contributes its rows or one NULL row, so projecting the full fact onto
        some columns and de-duplicating equals building the fact from only those relations and
        de-duplicating.  Marts use the narrow form.
        """
        past = F.flatten(F.transform("history", lambda h: F.transform(
            F.coalesce(h["category_ids"], _empty("bigint")),
            lambda category: F.struct(h["era_id"].alias("past_era_id"), category.alias("past_category_id")),
        )))
        value = F.transform("metrics", lambda m: F.struct(m["metric_id"], m["value"].alias("metric_value")))
        lists = {}
        if tags:
            lists["_tags"] = (F.transform("tag_ids", lambda t: F.struct(t.alias("tag_id"))), ["tag_id"])
        if categories:
            lists["_categories"] = (F.transform("category_ids", lambda t: F.struct(t.alias("category_id"))), ["category_id"])
        if history:
            lists["_past"] = (past, ["past_era_id", "past_category_id"])
        if metrics:
            lists["_metrics"] = (value, ["metric_id", "metric_value"])
        era = self.bridge_era_family.withColumnRenamed("family_id", "_era_family")
        docs = self.current_creatures.select("entity_id", "family_id", *[items.alias(n) for n, (items, _) in lists.items()])
        rows = docs.join(era, docs["family_id"] == era["_era_family"], "left").drop("_era_family")
        for name, (_, fields) in lists.items():
            rows = rows.withColumn(name, F.explode_outer(name)).select(
                *[c for c in rows.columns if c != name], *[F.col(f"{name}.{field}").alias(field) for field in fields]
            )
        return rows.unionByName(self.lone_families, allowMissingColumns=True)

    @cached_property
    def wide_fact(self) -> DataFrame:
        return self.fact().select(
            "entity_id", "family_id", "era_id", "tag_id", "category_id",
            "past_category_id", "past_era_id", "metric_id", "metric_value",
        )


def entity_tags(current: DataFrame) -> DataFrame:
    return flatten_array(current, "tag_ids", "tag_id", keep=["entity_id"])


def entity_categories(current: DataFrame) -> DataFrame:
    return flatten_array(current, "category_ids", "category_id", keep=["entity_id"])


def entity_history(current: DataFrame) -> DataFrame:
    rows = flatten_path(current, ["entity_id"], [("history", "h"), ("h.category_ids", "past_category_id")])
    return rows.select("entity_id", F.col("h.era_id").alias("past_era_id"), "past_category_id")


def entity_metrics(current: DataFrame) -> DataFrame:
    m = flatten_array(current, "metrics", "m", keep=["entity_id"])
    return m.select("entity_id", F.col("m.metric_id").alias("metric_id"), F.col("m.value").alias("value"))


def staged_resource(file_name: Column) -> Column:
    """Resource of a stageable landing file name, NULL for files that match no pattern."""
    name = F.regexp_extract(file_name, LANDING_FILE_PATTERN, 1)
    return F.when(name != "", name)


__all__ = [
    "Catalogue",
    "validate_creature_rows",
    "trim_creatures",
    "trim_generations",
    "parse_listings",
    "is_json_object",
    "staged_resource",
]


# -- Reference SQL (DuckDB) ---------------------------------------------------------------
# The same relations stated in SQL over the raw tables, as an independent check of the
# DataFrame jobs.  A body written with single quotes is turned into JSON by swapping the
# quotes that sit next to JSON punctuation (in such bodies, strings holding an apostrophe
# keep double quotes).

def sql_json(col: str) -> str:
    """DuckDB expression: the body as JSON, NULL when it is not valid JSON text."""
    swapped = (
        f"regexp_replace(regexp_replace({col}, '([\\[{{,:]\\s*)''', '\\1\"', 'g'),"
        f" '''(\\s*[\\]}},:])', '\"\\1', 'g')"
    )
    # An apostrophe between word characters outside double-quoted strings breaks the body.
    broken = f"regexp_matches(regexp_replace({col}, '\"[^\"]*\"', '\"\"', 'g'), '\\w''\\w')"
    return (
        f"TRY_CAST(CASE WHEN {col} LIKE '{{''%' THEN (CASE WHEN {broken} THEN NULL ELSE {swapped} END)"
        f" ELSE {col} END AS JSON)"
    )


def sql_id(expr: str) -> str:
    """DuckDB expression: the URL's last numeric path segment as BIGINT, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '/([0-9]+)/*(?:[?#].*)?$', 1), '') AS BIGINT)"


def sql_resource(expr: str) -> str:
    return f"NULLIF(regexp_extract({expr}, '/api/v2/([^/?#]+)', 1), '')"


CREATURE_CTES_SQL = f"""
cf_parsed AS (
    SELECT file_name, line_no, url, fetched_at, status, body,
           {sql_id('url')} AS entity_id,
           {sql_json('body')} AS j
    FROM creature_fetches
),
cf_checked AS (
    SELECT *,
        CASE
            WHEN NOT ends_with(file_name, '.jsonl') THEN 'partial_file'
            WHEN entity_id IS NULL THEN 'no_id'
            WHEN status IS NULL OR status <> 200 THEN 'http_error'
            WHEN body IS NULL THEN 'no_body'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparsable'
            WHEN json_type(j, '$.name') IS NULL OR json_type(j, '$.name') = 'NULL' THEN 'no_name'
        END AS reason
    FROM cf_parsed
),
cf_trim_all AS (
    SELECT file_name, line_no, entity_id, fetched_at,
        j->>'$.name' AS entity_name,
        {sql_id("j->>'$.species.url'")} AS family_id,
        COALESCE(list_transform(CAST(j->'$.moves' AS JSON[]), lambda m: {sql_id("m->>'$.move.url'")}), []::BIGINT[]) AS tag_ids,
        COALESCE(list_transform(CAST(j->'$.types' AS JSON[]), lambda t: {sql_id("t->>'$.type.url'")}), []::BIGINT[]) AS category_ids,
        COALESCE(list_transform(CAST(j->'$.stats' AS JSON[]), lambda s: {{
            'metric_id': {sql_id("s->>'$.stat.url'")},
            'metric_name': s->>'$.stat.name',
            'value': TRY_CAST(s->>'$.base_stat' AS BIGINT)}}), []) AS metrics,
        COALESCE(list_transform(CAST(j->'$.past_types' AS JSON[]), lambda h: {{
            'era_id': {sql_id("h->>'$.generation.url'")},
            'category_ids': COALESCE(list_transform(CAST(h->'$.types' AS JSON[]), lambda t: {sql_id("t->>'$.type.url'")}), []::BIGINT[])}}), []) AS history
    FROM cf_checked WHERE reason IS NULL
),
cf_trim AS (
    SELECT * FROM cf_trim_all
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY fetched_at) = 1
),
cf_current AS (
    SELECT * FROM cf_trim
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY fetched_at DESC, file_name DESC, line_no DESC) = 1
)"""

GENERATION_CTES_SQL = f"""
gf_parsed AS (
    SELECT file_name, line_no, url, fetched_at, status, body, {sql_json('body')} AS j
    FROM generation_fetches
),
gf_trim AS (
    SELECT file_name, line_no, {sql_id('url')} AS era_id, fetched_at, j->>'$.name' AS era_name,
        COALESCE(list_transform(CAST(j->'$.member_species' AS JSON[]), lambda s: {{
            'family_id': {sql_id("s->>'$.url'")}, 'family_name': s->>'$.name'}}), []) AS families
    FROM gf_parsed
    WHERE ends_with(file_name, '.jsonl') AND status = 200 AND body IS NOT NULL
      AND j IS NOT NULL AND json_type(j) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY fetched_at) = 1
),
gf_current AS (
    SELECT * FROM gf_trim
    QUALIFY row_number() OVER (PARTITION BY era_id ORDER BY fetched_at DESC, file_name DESC, line_no DESC) = 1
)"""

LISTING_CTES_SQL = f"""
lf_parsed AS (
    SELECT page_url, fetched_at, status, body, {sql_json('body')} AS j, {sql_resource('page_url')} AS resource
    FROM listing_fetches
),
lf_ok AS (
    SELECT * FROM lf_parsed
    WHERE status = 200 AND body IS NOT NULL AND j IS NOT NULL AND json_type(j) = 'OBJECT'
),
name_lists AS (
    SELECT resource, {sql_id("e->>'$.url'")} AS id, e->>'$.name' AS name
    FROM (
        SELECT resource, unnest(CAST(j->'$.results' AS JSON[])) AS e FROM lf_ok
        WHERE resource IN ('type', 'move')
        QUALIFY row_number() OVER (PARTITION BY resource ORDER BY fetched_at DESC, page_url DESC) = 1
    )
)"""

STAR_CTES_SQL = f"""
{CREATURE_CTES_SQL},
{GENERATION_CTES_SQL},
{LISTING_CTES_SQL},
dim_era AS (SELECT era_id, era_name FROM gf_current),
dim_family AS (
    SELECT f.family_id, f.family_name FROM (SELECT unnest(families) AS f FROM gf_current)
),
dim_tag AS (SELECT id AS tag_id, name AS tag_name FROM name_lists WHERE resource = 'move'),
dim_category AS (SELECT id AS category_id, name AS category_name FROM name_lists WHERE resource = 'type'),
dim_entity AS (SELECT entity_id, entity_name FROM cf_current),
dim_metric AS (
    SELECT DISTINCT m.metric_id, m.metric_name FROM (SELECT unnest(metrics) AS m FROM cf_current)
),
bridge_era_family AS (
    SELECT era_id, f.family_id FROM (SELECT era_id, unnest(families) AS f FROM gf_current)
),
bridge_entity_family AS (SELECT entity_id, family_id FROM cf_current),
bridge_entity_tag AS (SELECT entity_id, unnest(tag_ids) AS tag_id FROM cf_current),
bridge_entity_category AS (SELECT entity_id, unnest(category_ids) AS category_id FROM cf_current),
bridge_entity_history AS (
    SELECT entity_id, h.era_id AS past_era_id, unnest(h.category_ids) AS past_category_id
    FROM (SELECT entity_id, unnest(history) AS h FROM cf_current)
),
bridge_entity_metric AS (
    SELECT entity_id, m.metric_id, m.value FROM (SELECT entity_id, unnest(metrics) AS m FROM cf_current)
),
spine AS (
    SELECT ef.entity_id, ef.family_id, ea.era_id
    FROM bridge_entity_family ef FULL JOIN bridge_era_family ea ON ef.family_id = ea.family_id
),
wide_fact AS (
    SELECT s.entity_id, s.family_id, s.era_id, t.tag_id, c.category_id, h.past_category_id, h.past_era_id,
           m.metric_id, m.value AS metric_value
    FROM spine s
    LEFT JOIN bridge_entity_tag t ON t.entity_id = s.entity_id
    LEFT JOIN bridge_entity_category c ON c.entity_id = s.entity_id
    LEFT JOIN bridge_entity_history h ON h.entity_id = s.entity_id
    LEFT JOIN bridge_entity_metric m ON m.entity_id = s.entity_id
)"""
