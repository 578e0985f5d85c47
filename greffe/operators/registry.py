"""Build one nested record per enterprise from the flat register tables, raw or cleaned and labelled (silver).

A record embeds all child rows as arrays, so its size is unbounded. This layout is meant for serving; analytics
use the flat summaries in ``greffe.operators.companies``. Use ``nest_register_paginated`` to limit record size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.dates import day_first_date
from greffe.functions.identifiers import digits_only, format_dotted_number, undotted
from greffe.operators.keyed import get_earliest_per_key, lookup, with_membership
from greffe.operators.ordered import get_top_n_per_group, with_row_number

RECORD_KEYS = ["enterprise_number"]
# Maps each array column of a record to its source table.
CHILD_TABLES = {
    "denominations": "denomination",
    "addresses": "address",
    "activities": "activity",
    "contacts": "contact",
    "establishments": "establishment",
}
# Register type codes for an official name and a registered office.
OFFICIAL_NAME_TYPE = "001"
REGISTERED_OFFICE_TYPE = "REGO"

Register = Mapping[str, DataFrame]


def is_official_name(denomination: DataFrame | Column) -> Column:
    """Return a predicate matching official names. Accepts a denomination table or an array element."""
    return denomination["type_of_denomination"] == OFFICIAL_NAME_TYPE


def is_registered_seat(address: DataFrame | Column) -> Column:
    """Return a predicate matching registered offices. Accepts an address table or an array element."""
    return address["type_of_address"] == REGISTERED_OFFICE_TYPE


def join_filtered_children(
    enterprise: DataFrame, child: DataFrame, predicate: Callable[[DataFrame], Column]
) -> DataFrame:
    """Join enterprises to the child rows matching ``predicate``, keeping enterprises with no match."""
    filtered = child.filter(predicate(child)).withColumnRenamed(
        "entity_number", "enterprise_number"
    )
    enterprise_keys = enterprise.select("enterprise_number")
    # Spark can split a skewed key in an inner join, but not on the nullable side of an outer join.
    unmatched = enterprise_keys.join(
        filtered.select("enterprise_number").distinct(),
        "enterprise_number",
        "left_anti",
    )
    return enterprise_keys.join(filtered, "enterprise_number").unionByName(
        unmatched, allowMissingColumns=True
    )


def _to_item_structs(child: DataFrame) -> DataFrame:
    renamed = child.withColumnRenamed("entity_number", "enterprise_number")
    fields = [
        name for name in renamed.columns if name not in ("enterprise_number", "src_pos")
    ]
    return renamed.select(
        "enterprise_number", "src_pos", F.struct(*fields).alias("item")
    )


def _drop_orphan_rows(child: DataFrame, enterprise: DataFrame) -> DataFrame:
    """Drop child rows with no matching enterprise, so no arrays are built for them."""
    join_key = (
        "entity_number" if "entity_number" in child.columns else "enterprise_number"
    )
    return child.join(
        enterprise.select(F.col("enterprise_number").alias(join_key)),
        join_key,
        "left_semi",
    )


def _collect_in_source_order(item_col: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(IF({item_col} IS NULL, NULL, struct(src_pos, {item_col})))).{item_col}"
    )


def nest_children(records: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """Add one array column per child table with the enterprise's rows in source order, empty if there are none.

    Each child is aggregated to one row per enterprise before the join. This avoids join fan-out and lets all
    joins reuse the partitioning of those aggregations.
    """
    for name, child in children.items():
        aggregated = (
            _to_item_structs(child)
            .groupBy("enterprise_number")
            .agg(_collect_in_source_order("item").alias(name))
        )
        records = records.join(aggregated, "enterprise_number", "left")
    return records.withColumns({name: F.coalesce(name, F.array()) for name in children})


def nest_register(register: Register) -> DataFrame:
    """Build one record per enterprise with all five child arrays, without any cleaning."""
    enterprise = register["enterprise"].drop("src_pos")
    return nest_children(
        enterprise,
        {
            name: _drop_orphan_rows(register[table], enterprise)
            for name, table in CHILD_TABLES.items()
        },
    )


def nest_register_paginated(register: Register, page_size: int) -> DataFrame:
    """Build paginated ``nest_register`` records, for when an enterprise may have too many rows for one record.

    An enterprise's child rows are taken table by table and split into records of at most ``page_size`` entries,
    with a 1-based ``page`` number. Concatenating its pages gives the enterprise's full record.
    """
    child_dfs = [
        _to_item_structs(register[table])
        .withColumnRenamed("item", name)
        .withColumn("list_no", F.lit(list_no))
        for list_no, (name, table) in enumerate(CHILD_TABLES.items())
    ]
    items = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), child_dfs
    )
    pages = (
        with_row_number(items, ["enterprise_number"], ["list_no", "src_pos"])
        .groupBy(
            "enterprise_number",
            F.expr(f"(position - 1) div {page_size:d} + 1").alias("page"),
        )
        .agg(*(_collect_in_source_order(name).alias(name) for name in CHILD_TABLES))
    )
    records = (
        register["enterprise"].drop("src_pos").join(pages, "enterprise_number", "left")
    )
    return records.fillna({"page": 1}).withColumns(
        {name: F.coalesce(name, F.array()) for name in CHILD_TABLES}
    )


def build_merge_report(
    before: DataFrame, updates: DataFrame, after: DataFrame
) -> DataFrame:
    """Report the merge action (replaced, inserted or kept) and array sizes for each record in ``after``."""
    sizes = after.selectExpr(
        *RECORD_KEYS, "status", *(f"size({name}) AS n_{name}" for name in CHILD_TABLES)
    )
    flagged = with_membership(sizes, before, RECORD_KEYS, "was_stored")
    flagged = with_membership(flagged, updates, RECORD_KEYS, "updated")
    action = "CASE WHEN NOT updated THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS action"
    return flagged.selectExpr(*RECORD_KEYS, action, *sizes.columns[1:])


def detect_record_changes(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``action`` (inserted, changed or unchanged) and ``changed_lists`` to each record in ``updates``."""
    before = stored.select(*RECORD_KEYS, F.struct(*updates.columns).alias("_before"))
    is_unchanged = F.struct(*updates.columns).eqNullSafe(F.col("_before"))
    action = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
    )
    changed_lists = F.array(
        *(
            F.when(F.col(name) != F.col(f"_before.{name}"), name)
            for name in sorted(CHILD_TABLES)
        )
    )
    joined = updates.join(before, RECORD_KEYS, "left")
    return joined.withColumns(
        {"action": action, "changed_lists": F.array_compact(changed_lists)}
    ).drop("_before")


def with_primary_name(silver: DataFrame) -> DataFrame:
    """Add ``name`` from each silver record's first denomination."""
    return silver.withColumn("name", F.get("denominations.denomination", 0))


def build_code_labels(registry_code: DataFrame) -> DataFrame:
    """Build a lookup table with one ``label`` per ``domain`` and ``code``, skipping empty codes and descriptions.

    ``Status`` and ``JuridicalForm`` keep the last row per code. All NACE versions are merged into a single
    ``Nace`` domain, which keeps the first row per code.
    """
    return (
        registry_code.filter("code != '' AND description != ''")
        .withColumn(
            "domain", F.expr("IF(startswith(category, 'Nace'), 'Nace', category)")
        )
        .filter("domain IN ('Status', 'JuridicalForm', 'Nace')")
        .groupBy("domain", "code")
        .agg(
            F.expr(
                "IF(domain = 'Nace', min_by(description, src_pos), max_by(description, src_pos)) AS label"
            )
        )
    )


def with_usage_counts(labels: DataFrame, register: Register) -> DataFrame:
    """Add ``n_uses``, the number of register rows using each code. Codes in use without a label are included."""
    enterprise_codes = register["enterprise"].selectExpr(
        "stack(2, 'Status', status, 'JuridicalForm', juridical_form) AS (domain, code)"
    )
    codes = enterprise_codes.unionByName(
        register["activity"].selectExpr("'Nace' AS domain", "nace_code AS code")
    )
    usage_counts = (
        codes.filter("code IS NOT NULL")
        .groupBy("domain", "code")
        .agg(F.count("*").alias("n_uses"))
    )
    return labels.join(usage_counts, ["domain", "code"], "full").fillna({"n_uses": 0})


def with_label(
    df: DataFrame, labels: DataFrame, domain: str, code_col: str, label_col: str
) -> DataFrame:
    """Insert each code's label as ``label_col`` right after ``code_col``. Unknown codes get null.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions.
    """
    domain_labels = labels.filter(F.col("domain") == domain).selectExpr(
        f"code AS {code_col}", f"label AS {label_col}"
    )
    columns = df.columns
    columns.insert(columns.index(code_col) + 1, label_col)
    return lookup(df, domain_labels, [code_col]).select(*columns)


def label_enterprises(enterprises: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = with_label(enterprises, labels, "Status", "status", "status_label")
    return with_label(
        labelled, labels, "JuridicalForm", "juridical_form", "juridical_form_label"
    )


def label_activities(activity: DataFrame, labels: DataFrame) -> DataFrame:
    return with_label(activity, labels, "Nace", "nace_code", "nace_label").select(
        *activity.columns, "nace_label"
    )


def deduplicate_activities(
    activity: DataFrame, dedup_keys: Sequence[str] = ("nace_code",)
) -> DataFrame:
    """Keep the first row per entity and ``dedup_keys``.

    With the default keys, an earlier secondary activity takes precedence over a later main activity.
    """
    return get_earliest_per_key(activity, ["entity_number", *dedup_keys], ["src_pos"])


def with_start_date(df: DataFrame) -> DataFrame:
    return df.withColumn("start_date", day_first_date(F.col("start_date")))


def build_silver(register: Register) -> DataFrame:
    """Build cleaned, labelled records from the flat tables. Filter child tables first to reduce shuffle size."""
    labels = build_code_labels(register["registry_code"])
    denomination = register["denomination"]
    address = register["address"]
    children = {
        "denominations": denomination.filter(is_official_name(denomination)),
        "addresses": address.filter(is_registered_seat(address)),
        "activities": label_activities(
            deduplicate_activities(register["activity"]), labels
        ),
        "contacts": register["contact"],
        "establishments": with_start_date(register["establishment"]),
    }
    enterprise = register["enterprise"].drop("src_pos")
    matched_children = {
        name: _drop_orphan_rows(child, enterprise) for name, child in children.items()
    }
    return nest_children(
        label_enterprises(with_start_date(enterprise), labels), matched_children
    )


def clean_records(records: DataFrame, registry_code: DataFrame) -> DataFrame:
    """Clean already nested records, producing the same result as ``build_silver``.

    Arrays are cleaned in place, except for activities, which are exploded for deduplication and labelling.
    """
    labels = build_code_labels(registry_code)
    cleaned_arrays = {
        "denominations": F.filter("denominations", is_official_name),
        "addresses": F.filter("addresses", is_registered_seat),
        "establishments": F.transform(
            "establishments",
            lambda unit: unit.withField(
                "start_date", day_first_date(unit["start_date"])
            ),
        ),
    }
    cleaned = label_enterprises(
        with_start_date(records).withColumns(cleaned_arrays), labels
    )
    activity = records.select(
        "enterprise_number", F.posexplode("activities").alias("src_pos", "item")
    )
    activity = activity.selectExpr(
        "enterprise_number AS entity_number", "src_pos", "item.*"
    )
    activities = {
        "activities": label_activities(deduplicate_activities(activity), labels)
    }
    return nest_children(cleaned.drop("activities"), activities).select(
        *cleaned.columns
    )


def normalize_numbers(numbers: DataFrame, enterprise: DataFrame) -> DataFrame:
    """Normalize each distinct ``raw_number`` to ``digits`` and ``dotted`` formats and add an ``in_register`` flag."""
    normalized = (
        numbers.select("raw_number")
        .distinct()
        .withColumn("digits", digits_only("raw_number"))
    )
    registered = enterprise.selectExpr("enterprise_number AS dotted")
    flagged = with_membership(
        normalized.withColumn("dotted", format_dotted_number("digits")),
        registered,
        ["dotted"],
        "in_register",
    )
    return flagged.select("raw_number", "digits", "dotted", "in_register")


def get_first_enterprise_numbers(enterprise: DataFrame, batch_size: int) -> DataFrame:
    """Return the first ``batch_size`` non-empty enterprise numbers, without dots, for page collection."""
    batch = get_top_n_per_group(
        enterprise.filter("enterprise_number != ''"),
        [],
        ["src_pos"],
        batch_size,
        "position",
    )
    return batch.select("position", undotted("enterprise_number").alias("enterprise"))
