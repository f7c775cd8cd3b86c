"""Dimension models of the sales warehouse.

Each model is a pure function of DataFrames. Dimensions carry two sentinel members: key 0
('Undefined', the source value was missing) and key -1 ('Invalid', a lookup failed), so that
fact rows always find a member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import dates as D
from ledgerloom.functions.keys import key_text, surrogate_key
from ledgerloom.functions.labels import (
    CHILLER_STOCK,
    EMPLOYEE,
    INVALID,
    ON_CREDIT_HOLD,
    PERMITTED_TO_LOGON,
    SALESPERSON,
    SENT_STATEMENT,
    SYSTEM_USER,
    UNDEFINED,
    UNDERSUPPLY_BACKORDERED,
    fill_key,
    fill_text,
    label_boolean,
    label_weekend,
)
from ledgerloom.operators.lookup import add_sentinels, lookup
from ledgerloom.operators.sizing import broadcast_if_small
from ledgerloom.plans.staging import GEO_COLUMNS, code_set, holidays, named_codes, state_provinces
from ledgerloom.sources.tables import read_table

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Backorder labels of the junk dimension, in order: flag true, flag false, flag NULL, no header.
BACKORDER_LABELS = (UNDERSUPPLY_BACKORDERED[0], UNDERSUPPLY_BACKORDERED[1], UNDEFINED, INVALID)


# --- code-list dimensions -----------------------------------------------------------------


def dim_delivery_method(code_lists: DataFrame) -> DataFrame:
    """Delivery methods (key, name as stored) plus the two sentinel members."""
    return named_codes(code_lists, "delivery_method", "delivery_method_key", "delivery_method_name")


def dim_package_type(code_lists: DataFrame) -> DataFrame:
    """Package types (key, name as stored) plus the two sentinel members."""
    return named_codes(code_lists, "package_type", "package_type_key", "package_type_name")


def dim_person(people: DataFrame) -> DataFrame:
    """People with their four flags as labels; preferred name filled, full name as stored."""
    df = people.select(
        F.col("person_id").alias("person_key"),
        F.col("full_name"),
        fill_text(F.col("preferred_name")).alias("preferred_name"),
        label_boolean(F.col("is_permitted_to_logon"), PERMITTED_TO_LOGON).alias("is_permitted_to_logon"),
        label_boolean(F.col("is_system_user"), SYSTEM_USER).alias("is_system_user"),
        label_boolean(F.col("is_employee"), EMPLOYEE).alias("is_employee"),
        label_boolean(F.col("is_salesperson"), SALESPERSON).alias("is_salesperson"),
    )
    return add_sentinels(df, ["person_key"])


def dim_city(code_lists: DataFrame) -> DataFrame:
    """Cities with their state province and country attributes.

    A NULL state becomes 0 and looks up 'Undefined'; a state that names no province looks up
    'Invalid' text and country key -1.
    """
    cities = code_set(code_lists, "city").select(
        F.col("code_id").alias("city_key"),
        F.col("code_name").alias("city_name"),
        fill_key(F.col("parent_code_id")).alias("state_province_key"),
    )
    cities = add_sentinels(cities, ["city_key", "state_province_key"])
    provinces = state_provinces(code_lists)
    fetch = {c: c for c in GEO_COLUMNS if c != "state_province_key"}
    out = lookup(cities, provinces, "state_province_key", "state_province_key", fetch)
    return out.select("city_key", "city_name", "state_province_key", *[c for c in GEO_COLUMNS if c != "state_province_key"])


def membership_periods(memberships: DataFrame) -> DataFrame:
    """Distinct membership periods with a customer, membership filled, plus sentinel members."""
    df = (
        memberships.filter(F.col("customer_id").isNotNull())
        .distinct()
        .select(
            "customer_id",
            fill_text(F.col("membership")).alias("membership"),
            "begin_effective_date",
            "end_effective_date",
        )
    )
    return add_sentinels(df, ["customer_id"])


def dim_customer_membership(memberships: DataFrame) -> DataFrame:
    """Membership periods (see ``membership_periods``) sorted by customer id.

    Overlapping periods are kept as they are. Joins use ``membership_periods`` so that no
    global sort runs inside a larger plan.
    """
    return membership_periods(memberships).orderBy("customer_id")


# --- calendar -----------------------------------------------------------------------------


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    if start > end:
        return spark.createDataFrame([], "date date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date")
    )


def dim_date(code_lists: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar with ISO week, month and quarter labels, weekend and holiday flags.

    A day with several holidays appears once per holiday.
    """
    spark = code_lists.sparkSession
    days = date_spine(spark, start, end)
    hol = holidays(code_lists).filter(F.col("holiday_date").isNotNull())
    # Holidays are a fixed-size code set; the day spine is bounded by the calendar range.
    joined = days.join(broadcast_if_small(hol), days["date"] == hol["holiday_date"], "left")
    d = F.col("date")
    day_long, day_short = D.day_names(d)
    yw_num, yw = D.iso_week_labels(d)
    ym_num, ym = D.month_labels(d)
    yq_num, yq = D.quarter_labels(d)
    return joined.select(
        d.alias("date"),
        day_long.alias("day_of_week"),
        day_short.alias("day_of_week_short"),
        label_weekend(day_short).alias("is_weekday_or_weekend"),
        D.iso_week(d).cast("int").alias("week_number"),
        yw_num.alias("year_week_number"),
        yw.alias("year_week"),
        D.month_name(d).alias("month_name"),
        F.month(d).cast("int").alias("month"),
        ym_num.alias("year_month_number"),
        ym.alias("year_month"),
        F.quarter(d).cast("int").alias("quarter"),
        yq_num.alias("year_quarter_number"),
        yq.alias("year_quarter"),
        F.year(d).cast("int").alias("year"),
        F.when(F.col("holiday_date").isNotNull(), F.lit("Holiday")).otherwise(F.lit("Not Holiday")).alias("is_holiday"),
        fill_text(F.col("holiday_name")).alias("holiday_name"),
    )


def dim_year_month_comparing(calendar: DataFrame) -> DataFrame:
    """Each calendar date twice: 'Current Year' pointing at itself, 'Last Year' a year earlier."""
    d = F.col("date")
    pairs = F.array(
        F.struct(d.alias("date_for_reporting"), F.lit("Current Year").alias("comparing_type"), d.alias("date_for_joining")),
        F.struct(d.alias("date_for_reporting"), F.lit("Last Year").alias("comparing_type"), D.year_earlier(d).alias("date_for_joining")),
    )
    return calendar.select(F.inline(pairs)).orderBy("date_for_reporting")


# --- junk dimension -----------------------------------------------------------------------


def indicator_key(label, package_type_key) -> F.Column:
    """Key of the (backorder label, package type) combination: hash of 'label,package_key'."""
    return surrogate_key(key_text(label, package_type_key, sep=","))


def dim_sales_order_line_indicator(package_types: DataFrame) -> DataFrame:
    """Every backorder label combined with every package type member, with a hashed key."""
    spark = package_types.sparkSession
    labels = spark.createDataFrame([(lab,) for lab in BACKORDER_LABELS], "is_undersupply_backordered string")
    # Four literal labels: a proven bound, so this product never grows beyond 4 x package types.
    combos = package_types.crossJoin(F.broadcast(labels))
    return combos.select(
        "is_undersupply_backordered",
        "package_type_key",
        "package_type_name",
        indicator_key(F.col("is_undersupply_backordered"), F.col("package_type_key")).alias("sales_order_line_indicator_key"),
    )


# --- supplier -----------------------------------------------------------------------------

CONTACT_FETCH_KEYS = (
    "supplier_category_key",
    "primary_contact_person_key",
    "alternate_contact_person_key",
    "delivery_method_key",
    "delivery_city_key",
)


def _geo_lookup(df: DataFrame, cities: DataFrame, city_key: str, prefix: str = "", city_name: str = "city_name") -> DataFrame:
    fetch = {city_name: "city_name", **{f"{prefix}{c}": c for c in GEO_COLUMNS}}
    return lookup(df, cities, city_key, "city_key", fetch)


def dim_supplier(suppliers: DataFrame, code_lists: DataFrame, people: DataFrame) -> DataFrame:
    """Suppliers with category, both contacts, delivery method and delivery geography."""
    df = suppliers.select(
        F.col("supplier_id").alias("supplier_key"),
        "supplier_name",
        "payment_days",
        *[fill_key(F.col(src)).alias(dst) for src, dst in (
            ("supplier_category_id", "supplier_category_key"),
            ("primary_contact_person_id", "primary_contact_person_key"),
            ("alternate_contact_person_id", "alternate_contact_person_key"),
            ("delivery_method_id", "delivery_method_key"),
            ("delivery_city_id", "delivery_city_key"),
        )],
    )
    df = add_sentinels(df, ["supplier_key", *CONTACT_FETCH_KEYS])
    categories = named_codes(code_lists, "supplier_category", "supplier_category_key", "supplier_category_name")
    persons = dim_person(people).select("person_key", "full_name")
    df = lookup(df, categories, "supplier_category_key", "supplier_category_key", {"supplier_category_name": "supplier_category_name"})
    df = lookup(df, persons, "primary_contact_person_key", "person_key", {"primary_contact_full_name": "full_name"})
    df = lookup(df, persons, "alternate_contact_person_key", "person_key", {"alternate_contact_full_name": "full_name"})
    df = lookup(df, dim_delivery_method(code_lists), "delivery_method_key", "delivery_method_key", {"delivery_method_name": "delivery_method_name"})
    df = _geo_lookup(df, dim_city(code_lists), "delivery_city_key")
    return df.select(
        "supplier_key",
        "supplier_name",
        "payment_days",
        "supplier_category_key",
        "supplier_category_name",
        "primary_contact_person_key",
        "primary_contact_full_name",
        "alternate_contact_person_key",
        "alternate_contact_full_name",
        "delivery_method_key",
        "delivery_method_name",
        "delivery_city_key",
        "city_name",
        *GEO_COLUMNS,
    )


# --- customer -----------------------------------------------------------------------------

CUSTOMER_FK = (
    ("bill_to_customer_id", "bill_to_customer_key"),
    ("customer_category_id", "customer_category_key"),
    ("buying_group_id", "buying_group_key"),
    ("primary_contact_person_id", "primary_contact_person_key"),
    ("alternate_contact_person_id", "alternate_contact_person_key"),
    ("delivery_method_id", "delivery_method_key"),
    ("delivery_city_id", "delivery_city_key"),
)


def customer_base(customers: DataFrame) -> DataFrame:
    """Customers with labelled flags and filled foreign keys, plus the sentinel customers."""
    df = customers.select(
        "customer_id",
        "customer_name",
        label_boolean(F.col("is_statement_sent"), SENT_STATEMENT).alias("is_statement_sent"),
        label_boolean(F.col("is_on_credit_hold"), ON_CREDIT_HOLD).alias("is_on_credit_hold"),
        "payment_days",
        "credit_limit",
        "standard_discount_percentage",
        *[fill_key(F.col(src)).alias(dst) for src, dst in CUSTOMER_FK],
        "account_opened_date",
    )
    return add_sentinels(df, ["customer_id", *[dst for _, dst in CUSTOMER_FK]])


def customer_key(customer_id, membership, begin_effective_date) -> F.Column:
    """Key of a customer version: sentinels keep 0 and -1, others hash id || membership || begin.

    A customer without a membership or begin date gets a NULL key.
    """
    return (
        F.when(customer_id == 0, F.lit(0).cast("bigint"))
        .when(customer_id == -1, F.lit(-1).cast("bigint"))
        .otherwise(surrogate_key(key_text(customer_id, membership, begin_effective_date)))
    )


def customer_versions(customers: DataFrame, memberships: DataFrame) -> DataFrame:
    """(customer_id, customer_key, begin, end) for every customer version of ``dim_customer``.

    The same rows as dim_customer's key columns without its descriptive lookups, so facts can
    join versions without building the whole dimension.
    """
    base = add_sentinels(customers.select("customer_id"), ["customer_id"])
    v = base.join(membership_periods(memberships), "customer_id", "left")
    return v.select(
        "customer_id",
        customer_key(F.col("customer_id"), F.col("membership"), F.col("begin_effective_date")).alias("customer_key"),
        "begin_effective_date",
        "end_effective_date",
    )


def dim_customer(customers: DataFrame, memberships: DataFrame, code_lists: DataFrame, people: DataFrame) -> DataFrame:
    """Versioned customers: one row per customer and membership period, 35 columns.

    Flags are labelled, foreign keys filled, and bill-to name, category, buying group, both
    contacts, delivery method and delivery geography looked up. The membership join comes last,
    so the one-to-many expansion happens after every one-to-one lookup.
    """
    base = customer_base(customers)
    bill_to = base.select(F.col("customer_id").alias("_bt_id"), F.col("customer_name").alias("_bt_name"))
    df = base.join(bill_to, base["bill_to_customer_key"] == bill_to["_bt_id"], "left")
    df = df.withColumn("bill_to_customer_name", F.when(F.col("_bt_id").isNull(), F.lit(INVALID)).otherwise(F.col("_bt_name"))).drop("_bt_id", "_bt_name")
    categories = named_codes(code_lists, "customer_category", "customer_category_key", "customer_category_name")
    groups = named_codes(code_lists, "buying_group", "buying_group_key", "buying_group_name")
    persons = dim_person(people).select("person_key", "full_name")
    df = lookup(df, categories, "customer_category_key", "customer_category_key", {"customer_category_name": "customer_category_name"})
    df = lookup(df, groups, "buying_group_key", "buying_group_key", {"buying_group_name": "buying_group_name"})
    df = lookup(df, persons, "primary_contact_person_key", "person_key", {"primary_contact_full_name": "full_name"})
    df = lookup(df, persons, "alternate_contact_person_key", "person_key", {"alternate_contact_full_name": "full_name"})
    df = lookup(df, dim_delivery_method(code_lists), "delivery_method_key", "delivery_method_key", {"delivery_method_name": "delivery_method_name"})
    df = _geo_lookup(df, dim_city(code_lists), "delivery_city_key", prefix="delivery_", city_name="delivery_city_name")
    df = df.join(membership_periods(memberships), "customer_id", "left")
    return df.select(
        customer_key(F.col("customer_id"), F.col("membership"), F.col("begin_effective_date")).alias("customer_key"),
        "customer_id",
        "customer_name",
        "is_statement_sent",
        "is_on_credit_hold",
        "payment_days",
        "credit_limit",
        "standard_discount_percentage",
        "membership",
        "begin_effective_date",
        "end_effective_date",
        "bill_to_customer_key",
        "bill_to_customer_name",
        "customer_category_key",
        "customer_category_name",
        "buying_group_key",
        "buying_group_name",
        "primary_contact_person_key",
        "primary_contact_full_name",
        "alternate_contact_person_key",
        "alternate_contact_full_name",
        "delivery_method_key",
        "delivery_method_name",
        "delivery_city_key",
        "delivery_city_name",
        *[f"delivery_{c}" for c in GEO_COLUMNS],
        "account_opened_date",
    )


# --- category hierarchy -------------------------------------------------------------------


def category_columns(categories: DataFrame) -> DataFrame:
    """Categories with name, parent and level filled."""
    return categories.select(
        F.col("category_id").alias("category_key"),
        fill_text(F.col("category_name")).alias("category_name"),
        fill_key(F.col("parent_category_id")).alias("parent_category_key"),
        F.coalesce(F.col("category_level"), F.lit(0).cast("bigint")).alias("category_level"),
    )


def category_members(categories: DataFrame) -> DataFrame:
    """The categories and the sentinel members 0 and -1."""
    return add_sentinels(category_columns(categories), ["category_key", "parent_category_key", "category_level"])


def dim_category(categories: DataFrame) -> DataFrame:
    """Categories of declared level 1-4 with parent name and the ancestor at each level.

    Levels are trusted as declared. Above the node, level k holds the ancestor reached after
    (level - k) parent links, NULL where a link names no category; below it, key 0 and
    'Undefined'. The hierarchy is bounded at four levels, so the flattening is three self-joins.
    """
    members = category_columns(categories)
    joined = members.filter(F.col("category_level").between(1, 4)).withColumn("_0_parent", F.col("parent_category_key"))
    for up in (1, 2, 3):
        above = members.select(
            F.col("category_key").alias(f"_{up}_key"), F.col("category_name").alias(f"_{up}_name"), F.col("parent_category_key").alias(f"_{up}_parent")
        )
        joined = joined.join(broadcast_if_small(above), F.col(f"_{up - 1}_parent") == F.col(f"_{up}_key"), "left")
    lvl = F.col("category_level")
    keys = ["category_key", "_1_key", "_2_key", "_3_key"]
    names = ["category_name", "_1_name", "_2_name", "_3_name"]
    cols = []
    for k in range(1, 5):
        key_expr = F.when(lvl < k, F.lit(0).cast("bigint"))
        name_expr = F.when(lvl < k, F.lit(UNDEFINED))
        for level in range(k, 5):
            key_expr = key_expr.when(lvl == level, F.col(keys[level - k]))
            name_expr = name_expr.when(lvl == level, F.col(names[level - k]))
        cols += [key_expr.alias(f"category_level_{k}_key"), name_expr.alias(f"category_level_{k}_name")]
    return joined.select("category_key", "category_name", "parent_category_key", F.col("_1_name").alias("parent_category_name"), "category_level", *cols)


def dim_category_map_bridge(category_dim: DataFrame) -> DataFrame:
    """Bag of (parent_category, child_category) name pairs: each category with itself and its
    ancestors one, two and three steps up, matched by name (repeated names multiply rows)."""
    c = category_dim.select("category_name", "parent_category_key", "parent_category_name")
    by_name = c.select(
        F.col("category_name").alias("_m_name"),
        F.col("parent_category_key").alias("_m_parent_key"),
        F.col("parent_category_name").alias("_m_parent_name"),
    )
    by_name2 = by_name.select(
        F.col("_m_name").alias("_g_name"),
        F.col("_m_parent_key").alias("_g_parent_key"),
        F.col("_m_parent_name").alias("_g_parent_name"),
    )
    self_pairs = c.select(F.col("category_name").alias("parent_category"), F.col("category_name").alias("child_category"))
    one_up = c.filter(F.col("parent_category_key") != 0).select(
        F.col("parent_category_name").alias("parent_category"), F.col("category_name").alias("child_category")
    )
    p = c.join(broadcast_if_small(by_name), F.col("parent_category_name") == F.col("_m_name"), "inner")
    two_up = p.filter(F.col("_m_parent_key") != 0).select(
        F.col("_m_parent_name").alias("parent_category"), F.col("category_name").alias("child_category")
    )
    g = p.join(broadcast_if_small(by_name2), F.col("_m_parent_name") == F.col("_g_name"), "inner")
    three_up = g.filter(F.col("_g_parent_key") != 0).select(
        F.col("_g_parent_name").alias("parent_category"), F.col("category_name").alias("child_category")
    )
    return self_pairs.unionByName(one_up).unionByName(two_up).unionByName(three_up)


# --- product ------------------------------------------------------------------------------


def dim_product(
    stock_items: DataFrame,
    suppliers: DataFrame,
    code_lists: DataFrame,
    people: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Stock items with supplier, colour, both package types and category attributes (45 columns).

    Products attached to several categories appear once per distinct category; products with no
    category get category key -1 and level -1, and a missing supplier leaves payment days NULL.
    """
    df = stock_items.select(
        F.col("stock_item_id").alias("product_key"),
        F.col("stock_item_name").alias("product_name"),
        fill_text(F.col("brand")).alias("brand_name"),
        fill_text(F.col("size")).alias("size_name"),
        label_boolean(F.col("is_chiller_stock"), CHILLER_STOCK).alias("is_chiller_stock"),
        fill_text(F.col("tags")).alias("tags"),
        "lead_time_days",
        "typical_weight_per_unit",
        "recommended_retail_price",
        "unit_price",
        "tax_rate",
        "quantity_per_outer",
        fill_key(F.col("supplier_id")).alias("supplier_key"),
        fill_key(F.col("color_id")).alias("color_key"),
        fill_key(F.col("unit_package_id")).alias("unit_package_type_key"),
        fill_key(F.col("outer_package_id")).alias("outer_package_type_key"),
    )
    df = add_sentinels(df, ["product_key", "supplier_key", "color_key", "unit_package_type_key", "outer_package_type_key"])
    sup = dim_supplier(suppliers, code_lists, people)
    supplier_fetch = {
        "supplier_name": "supplier_name",
        "payment_days": "payment_days",
        "supplier_category_key": "supplier_category_key",
        "supplier_category_name": "supplier_category_name",
        "primary_contact_person_key": "primary_contact_person_key",
        "primary_contact_full_name": "primary_contact_full_name",
        "alternate_contact_person_key": "alternate_contact_person_key",
        "alternate_contact_full_name": "alternate_contact_full_name",
        "delivery_method_key": "delivery_method_key",
        "delivery_method_name": "delivery_method_name",
        "delivery_city_key": "delivery_city_key",
        "delivery_city_name": "city_name",
        **{f"delivery_{c}": c for c in GEO_COLUMNS},
    }
    df = lookup(df, sup, "supplier_key", "supplier_key", supplier_fetch, keep_null=("payment_days",))
    colors = named_codes(code_lists, "color", "color_key", "color_name")
    packages = dim_package_type(code_lists)
    df = lookup(df, colors, "color_key", "color_key", {"color_name": "color_name"})
    df = lookup(df, packages, "unit_package_type_key", "package_type_key", {"unit_package_type_name": "package_type_name"})
    df = lookup(df, packages, "outer_package_type_key", "package_type_key", {"outer_package_type_name": "package_type_name"})
    pairs = product_categories.select(F.col("product_id").alias("_pc_product"), F.col("category_id").alias("_pc_category")).distinct()
    df = df.join(pairs, F.col("product_key") == F.col("_pc_product"), "left")
    cats = dim_category(categories).select("category_key", "category_name", "parent_category_key", "category_level")
    cats = cats.select(*[F.col(c).alias(f"_c_{c}") for c in cats.columns])
    df = df.join(broadcast_if_small(cats), F.col("_pc_category") == F.col("_c_category_key"), "left")
    parent_names = dim_category(categories).select(F.col("category_key").alias("_pp_key"), F.col("category_name").alias("_pp_name"))
    df = df.join(broadcast_if_small(parent_names), F.col("_c_parent_category_key") == F.col("_pp_key"), "left")
    minus_one = F.lit(-1).cast("bigint")
    return df.select(
        "product_key",
        "product_name",
        "brand_name",
        "size_name",
        "is_chiller_stock",
        "tags",
        "lead_time_days",
        "typical_weight_per_unit",
        "recommended_retail_price",
        "unit_price",
        "tax_rate",
        "quantity_per_outer",
        "supplier_key",
        *supplier_fetch.keys(),
        "color_key",
        "color_name",
        "unit_package_type_key",
        "unit_package_type_name",
        "outer_package_type_key",
        "outer_package_type_name",
        F.coalesce(F.col("_pc_category"), minus_one).alias("category_key"),
        F.coalesce(F.col("_c_category_name"), F.lit(INVALID)).alias("category_name"),
        F.coalesce(F.col("_c_parent_category_key"), minus_one).alias("parent_category_key"),
        F.coalesce(F.col("_pp_name"), F.lit(INVALID)).alias("parent_category_name"),
        F.coalesce(F.col("_c_category_level"), minus_one).alias("category_level"),
    )


# --- (spark, folder) entry points -----------------------------------------------------------


def load_dim_delivery_method(spark: SparkSession, root: str) -> DataFrame:
    return dim_delivery_method(read_table(spark, root, "code_lists"))


def load_dim_package_type(spark: SparkSession, root: str) -> DataFrame:
    return dim_package_type(read_table(spark, root, "code_lists"))


def load_dim_person(spark: SparkSession, root: str) -> DataFrame:
    return dim_person(read_table(spark, root, "people"))


def load_dim_city(spark: SparkSession, root: str) -> DataFrame:
    return dim_city(read_table(spark, root, "code_lists"))


def load_dim_customer_membership(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer_membership(read_table(spark, root, "memberships"))


def load_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dim_date(read_table(spark, root, "code_lists"))


def load_dim_year_month_comparing(spark: SparkSession, root: str) -> DataFrame:
    return dim_year_month_comparing(load_dim_date(spark, root))


def load_dim_sales_order_line_indicator(spark: SparkSession, root: str) -> DataFrame:
    return dim_sales_order_line_indicator(load_dim_package_type(spark, root))


def load_dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    return dim_supplier(read_table(spark, root, "suppliers"), read_table(spark, root, "code_lists"), read_table(spark, root, "people"))


def load_dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return dim_customer(
        read_table(spark, root, "customers"),
        read_table(spark, root, "memberships"),
        read_table(spark, root, "code_lists"),
        read_table(spark, root, "people"),
    )


def load_dim_category(spark: SparkSession, root: str) -> DataFrame:
    return dim_category(read_table(spark, root, "categories"))


def load_dim_category_map_bridge(spark: SparkSession, root: str) -> DataFrame:
    return dim_category_map_bridge(load_dim_category(spark, root))


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    names = ("stock_items", "suppliers", "code_lists", "people", "product_categories", "categories")
    return dim_product(*[read_table(spark, root, name) for name in names])


# --- reference SQL (DuckDB), used by the tests ----------------------------------------------

DIM_DELIVERY_METHOD_SQL = """
SELECT code_id AS delivery_method_key, code_name AS delivery_method_name FROM code_lists WHERE code_set = 'delivery_method'
UNION ALL SELECT 0, 'Undefined'
UNION ALL SELECT -1, 'Invalid'
"""

DIM_PACKAGE_TYPE_SQL = """
SELECT code_id AS package_type_key, code_name AS package_type_name FROM code_lists WHERE code_set = 'package_type'
UNION ALL SELECT 0, 'Undefined'
UNION ALL SELECT -1, 'Invalid'
"""

DIM_PERSON_SQL = """
SELECT person_id AS person_key, full_name, coalesce(preferred_name, 'Undefined') AS preferred_name,
       CASE WHEN is_permitted_to_logon THEN 'Permitted to Logon' WHEN NOT is_permitted_to_logon THEN 'Not Permitted to Logon' ELSE 'Undefined' END AS is_permitted_to_logon,
       CASE WHEN is_system_user THEN 'System User' WHEN NOT is_system_user THEN 'Not System User' ELSE 'Undefined' END AS is_system_user,
       CASE WHEN is_employee THEN 'Employee' WHEN NOT is_employee THEN 'Not Employee' ELSE 'Undefined' END AS is_employee,
       CASE WHEN is_salesperson THEN 'Salesperson' WHEN NOT is_salesperson THEN 'Not Salesperson' ELSE 'Undefined' END AS is_salesperson
FROM people
UNION ALL SELECT 0, 'Undefined', 'Undefined', 'Undefined', 'Undefined', 'Undefined', 'Undefined'
UNION ALL SELECT -1, 'Invalid', 'Invalid', 'Invalid', 'Invalid', 'Invalid', 'Invalid'
"""

DIM_CUSTOMER_MEMBERSHIP_SQL = """
SELECT customer_id, coalesce(membership, 'Undefined') AS membership, begin_effective_date, end_effective_date
FROM (SELECT DISTINCT * FROM memberships WHERE customer_id IS NOT NULL)
UNION ALL SELECT 0, 'Undefined', NULL, NULL
UNION ALL SELECT -1, 'Invalid', NULL, NULL
"""

DIM_DATE_SQL = """
WITH d AS (SELECT g::DATE AS date FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) t(g)),
hol AS (SELECT code_date, code_name FROM code_lists WHERE code_set = 'holiday' AND code_date IS NOT NULL)
SELECT d.date,
       strftime(d.date, '%A') AS day_of_week,
       strftime(d.date, '%a') AS day_of_week_short,
       CASE WHEN dayofweek(d.date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS is_weekday_or_weekend,
       weekofyear(d.date)::INT AS week_number,
       strftime(d.date, '%G%V') AS year_week_number,
       strftime(d.date, '%G/W%V') AS year_week,
       strftime(d.date, '%B') AS month_name,
       month(d.date)::INT AS month,
       strftime(d.date, '%Y%m') AS year_month_number,
       strftime(d.date, '%Y/M%m') AS year_month,
       quarter(d.date)::INT AS quarter,
       year(d.date)::VARCHAR || quarter(d.date)::VARCHAR AS year_quarter_number,
       year(d.date)::VARCHAR || '/Q' || quarter(d.date)::VARCHAR AS year_quarter,
       year(d.date)::INT AS year,
       CASE WHEN hol.code_date IS NOT NULL THEN 'Holiday' ELSE 'Not Holiday' END AS is_holiday,
       coalesce(hol.code_name, 'Undefined') AS holiday_name
FROM d LEFT JOIN hol ON hol.code_date = d.date
"""

DIM_YEAR_MONTH_COMPARING_SQL = "WITH dd AS (" + DIM_DATE_SQL + """)
SELECT date AS date_for_reporting, 'Current Year' AS comparing_type, date AS date_for_joining FROM dd
UNION ALL
SELECT date, 'Last Year', (date - INTERVAL 1 YEAR)::DATE FROM dd
"""


# Surrogate key of a text in DuckDB: the same 60-bit MD5 prefix as ``surrogate_key``.
def _key_sql(text: str) -> str:
    return f"('0x' || substr(md5({text}), 1, 15))::BIGINT"


DIM_CITY_SQL = """
WITH st AS (
    SELECT code_id AS state_province_key, code_name AS state_province_name,
           json_extract_string(details, '$.sales_territory') AS sales_territory,
           TRY_CAST(json_extract_string(details, '$.country_id') AS BIGINT) AS country_key,
           json_extract_string(details, '$.country_name') AS country_name,
           json_extract_string(details, '$.country_type') AS country_type,
           json_extract_string(details, '$.continent') AS continent_name,
           json_extract_string(details, '$.region') AS region_name,
           json_extract_string(details, '$.subregion') AS subregion_name
    FROM code_lists WHERE code_set = 'state_province'
    UNION ALL SELECT 0, 'Undefined', 'Undefined', 0, 'Undefined', 'Undefined', 'Undefined', 'Undefined', 'Undefined'
    UNION ALL SELECT -1, 'Invalid', 'Invalid', -1, 'Invalid', 'Invalid', 'Invalid', 'Invalid', 'Invalid'
),
c AS (
    SELECT code_id AS city_key, code_name AS city_name, coalesce(parent_code_id, 0) AS state_province_key FROM code_lists WHERE code_set = 'city'
    UNION ALL SELECT 0, 'Undefined', 0
    UNION ALL SELECT -1, 'Invalid', -1
)
SELECT c.city_key, c.city_name, c.state_province_key,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.state_province_name END AS state_province_name,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.sales_territory END AS sales_territory,
       CASE WHEN st.state_province_key IS NULL THEN -1 ELSE st.country_key END AS country_key,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.country_name END AS country_name,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.country_type END AS country_type,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.continent_name END AS continent_name,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.region_name END AS region_name,
       CASE WHEN st.state_province_key IS NULL THEN 'Invalid' ELSE st.subregion_name END AS subregion_name
FROM c LEFT JOIN st ON st.state_province_key = c.state_province_key
"""

DIM_SALES_ORDER_LINE_INDICATOR_SQL = f"""
WITH pt AS ({DIM_PACKAGE_TYPE_SQL}),
lab AS (SELECT * FROM (VALUES ('Undersupply Backordered'), ('Not Undersupply Backordered'), ('Undefined'), ('Invalid')) t(is_undersupply_backordered))
SELECT lab.is_undersupply_backordered, pt.package_type_key, pt.package_type_name,
       {_key_sql("lab.is_undersupply_backordered || ',' || pt.package_type_key::VARCHAR")} AS sales_order_line_indicator_key
FROM lab CROSS JOIN pt
"""

# Customer versions: every customer (and the two sentinel customers) with each membership period.
# Membership periods with the sentinel members, as the CTE ``mem``.
MEMBERSHIP_PERIODS_CTE_SQL = """
mem AS (
    SELECT customer_id, coalesce(membership, 'Undefined') AS membership, begin_effective_date, end_effective_date
    FROM (SELECT DISTINCT * FROM memberships WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 0, 'Undefined', NULL, NULL
    UNION ALL SELECT -1, 'Invalid', NULL, NULL
)"""

CUSTOMER_VERSIONS_SQL = MEMBERSHIP_PERIODS_CTE_SQL + f""",
v AS (
    SELECT c.customer_id,
           CASE WHEN c.customer_id = 0 THEN 0 WHEN c.customer_id = -1 THEN -1
                ELSE {_key_sql("c.customer_id::VARCHAR || m.membership || strftime(m.begin_effective_date, '%Y-%m-%d')")} END AS customer_key,
           m.begin_effective_date AS b, m.end_effective_date AS e
    FROM (SELECT customer_id FROM customers UNION ALL SELECT 0 UNION ALL SELECT -1) c
    LEFT JOIN mem m ON m.customer_id = c.customer_id
)
"""

DIM_CATEGORY_SQL = """
WITH m AS (
    SELECT category_id AS key, coalesce(category_name, 'Undefined') AS name,
           coalesce(parent_category_id, 0) AS parent, coalesce(category_level, 0) AS level
    FROM categories
)
SELECT m.key AS category_key, m.name AS category_name, m.parent AS parent_category_key, a.name AS parent_category_name, m.level AS category_level,
       CASE m.level WHEN 1 THEN m.key WHEN 2 THEN a.key WHEN 3 THEN b.key WHEN 4 THEN c.key END AS category_level_1_key,
       CASE m.level WHEN 1 THEN m.name WHEN 2 THEN a.name WHEN 3 THEN b.name WHEN 4 THEN c.name END AS category_level_1_name,
       CASE m.level WHEN 1 THEN 0 WHEN 2 THEN m.key WHEN 3 THEN a.key WHEN 4 THEN b.key END AS category_level_2_key,
       CASE m.level WHEN 1 THEN 'Undefined' WHEN 2 THEN m.name WHEN 3 THEN a.name WHEN 4 THEN b.name END AS category_level_2_name,
       CASE WHEN m.level < 3 THEN 0 WHEN m.level = 3 THEN m.key ELSE a.key END AS category_level_3_key,
       CASE WHEN m.level < 3 THEN 'Undefined' WHEN m.level = 3 THEN m.name ELSE a.name END AS category_level_3_name,
       CASE WHEN m.level < 4 THEN 0 ELSE m.key END AS category_level_4_key,
       CASE WHEN m.level < 4 THEN 'Undefined' ELSE m.name END AS category_level_4_name
FROM m LEFT JOIN m a ON a.key = m.parent LEFT JOIN m b ON b.key = a.parent LEFT JOIN m c ON c.key = b.parent
WHERE m.level BETWEEN 1 AND 4
"""

DIM_CATEGORY_MAP_BRIDGE_SQL = f"""
WITH c AS ({DIM_CATEGORY_SQL})
SELECT category_name AS parent_category, category_name AS child_category FROM c
UNION ALL
SELECT parent_category_name, category_name FROM c WHERE parent_category_key <> 0
UNION ALL
SELECT p.parent_category_name, c.category_name FROM c JOIN c p ON p.category_name = c.parent_category_name WHERE p.parent_category_key <> 0
UNION ALL
SELECT g.parent_category_name, c.category_name FROM c JOIN c i ON i.category_name = c.parent_category_name
JOIN c g ON g.category_name = i.parent_category_name WHERE g.parent_category_key <> 0
"""


def _looked_up_sql(alias: str, key: str, column: str, name: str, miss) -> str:
    return f"CASE WHEN {alias}.{key} IS NULL THEN {miss} ELSE {alias}.{column} END AS {name}"


DIM_SUPPLIER_SQL = f"""
WITH s AS (
    SELECT supplier_id AS supplier_key, supplier_name, payment_days,
           coalesce(supplier_category_id, 0) AS supplier_category_key,
           coalesce(primary_contact_person_id, 0) AS primary_contact_person_key,
           coalesce(alternate_contact_person_id, 0) AS alternate_contact_person_key,
           coalesce(delivery_method_id, 0) AS delivery_method_key,
           coalesce(delivery_city_id, 0) AS delivery_city_key
    FROM suppliers
    UNION ALL SELECT 0, 'Undefined', NULL, 0, 0, 0, 0, 0
    UNION ALL SELECT -1, 'Invalid', NULL, -1, -1, -1, -1, -1
),
sc AS (
    SELECT code_id AS k, code_name AS n FROM code_lists WHERE code_set = 'supplier_category'
    UNION ALL SELECT 0, 'Undefined' UNION ALL SELECT -1, 'Invalid'
),
pp AS ({DIM_PERSON_SQL}),
dm AS ({DIM_DELIVERY_METHOD_SQL}),
ct AS ({DIM_CITY_SQL})
SELECT s.supplier_key, s.supplier_name, s.payment_days,
       s.supplier_category_key, {_looked_up_sql("sc", "k", "n", "supplier_category_name", "'Invalid'")},
       s.primary_contact_person_key, {_looked_up_sql("p1", "person_key", "full_name", "primary_contact_full_name", "'Invalid'")},
       s.alternate_contact_person_key, {_looked_up_sql("p2", "person_key", "full_name", "alternate_contact_full_name", "'Invalid'")},
       s.delivery_method_key, {_looked_up_sql("dm", "delivery_method_key", "delivery_method_name", "delivery_method_name", "'Invalid'")},
       s.delivery_city_key, {_looked_up_sql("ct", "city_key", "city_name", "city_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "state_province_key", "state_province_key", "-1")},
       {_looked_up_sql("ct", "city_key", "state_province_name", "state_province_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "sales_territory", "sales_territory", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "country_key", "country_key", "-1")},
       {_looked_up_sql("ct", "city_key", "country_name", "country_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "country_type", "country_type", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "continent_name", "continent_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "region_name", "region_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "subregion_name", "subregion_name", "'Invalid'")}
FROM s
LEFT JOIN sc ON sc.k = s.supplier_category_key
LEFT JOIN pp p1 ON p1.person_key = s.primary_contact_person_key
LEFT JOIN pp p2 ON p2.person_key = s.alternate_contact_person_key
LEFT JOIN dm ON dm.delivery_method_key = s.delivery_method_key
LEFT JOIN ct ON ct.city_key = s.delivery_city_key
"""


def _code_sql(code_set: str) -> str:
    return (
        f"SELECT code_id AS k, code_name AS n FROM code_lists WHERE code_set = '{code_set}' "
        "UNION ALL SELECT 0, 'Undefined' UNION ALL SELECT -1, 'Invalid'"
    )


DIM_CUSTOMER_SQL = "WITH " + MEMBERSHIP_PERIODS_CTE_SQL + f""",
b AS (
    SELECT customer_id, customer_name,
           CASE WHEN is_statement_sent THEN 'Sent Statement' WHEN NOT is_statement_sent THEN 'Not Sent Statement' ELSE 'Undefined' END AS is_statement_sent,
           CASE WHEN is_on_credit_hold THEN 'On Credit Hold' WHEN NOT is_on_credit_hold THEN 'Not On Credit Hold' ELSE 'Undefined' END AS is_on_credit_hold,
           payment_days, credit_limit, standard_discount_percentage,
           coalesce(bill_to_customer_id, 0) AS bill_to_customer_key, coalesce(customer_category_id, 0) AS customer_category_key,
           coalesce(buying_group_id, 0) AS buying_group_key, coalesce(primary_contact_person_id, 0) AS primary_contact_person_key,
           coalesce(alternate_contact_person_id, 0) AS alternate_contact_person_key, coalesce(delivery_method_id, 0) AS delivery_method_key,
           coalesce(delivery_city_id, 0) AS delivery_city_key, account_opened_date
    FROM customers
    UNION ALL SELECT 0, 'Undefined', 'Undefined', 'Undefined', NULL, NULL, NULL, 0, 0, 0, 0, 0, 0, 0, NULL
    UNION ALL SELECT -1, 'Invalid', 'Invalid', 'Invalid', NULL, NULL, NULL, -1, -1, -1, -1, -1, -1, -1, NULL
),
cc AS ({_code_sql("customer_category")}),
bg AS ({_code_sql("buying_group")}),
pp AS ({DIM_PERSON_SQL}),
dm AS ({DIM_DELIVERY_METHOD_SQL}),
ct AS ({DIM_CITY_SQL})
SELECT CASE WHEN b.customer_id = 0 THEN 0 WHEN b.customer_id = -1 THEN -1
            ELSE {_key_sql("b.customer_id::VARCHAR || m.membership || strftime(m.begin_effective_date, '%Y-%m-%d')")} END AS customer_key,
       b.customer_id, b.customer_name, b.is_statement_sent, b.is_on_credit_hold, b.payment_days, b.credit_limit,
       b.standard_discount_percentage, m.membership, m.begin_effective_date, m.end_effective_date,
       b.bill_to_customer_key, {_looked_up_sql("bt", "customer_id", "customer_name", "bill_to_customer_name", "'Invalid'")},
       b.customer_category_key, {_looked_up_sql("cc", "k", "n", "customer_category_name", "'Invalid'")},
       b.buying_group_key, {_looked_up_sql("bg", "k", "n", "buying_group_name", "'Invalid'")},
       b.primary_contact_person_key, {_looked_up_sql("p1", "person_key", "full_name", "primary_contact_full_name", "'Invalid'")},
       b.alternate_contact_person_key, {_looked_up_sql("p2", "person_key", "full_name", "alternate_contact_full_name", "'Invalid'")},
       b.delivery_method_key, {_looked_up_sql("dm", "delivery_method_key", "delivery_method_name", "delivery_method_name", "'Invalid'")},
       b.delivery_city_key, {_looked_up_sql("ct", "city_key", "city_name", "delivery_city_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "state_province_key", "delivery_state_province_key", "-1")},
       {_looked_up_sql("ct", "city_key", "state_province_name", "delivery_state_province_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "sales_territory", "delivery_sales_territory", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "country_key", "delivery_country_key", "-1")},
       {_looked_up_sql("ct", "city_key", "country_name", "delivery_country_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "country_type", "delivery_country_type", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "continent_name", "delivery_continent_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "region_name", "delivery_region_name", "'Invalid'")},
       {_looked_up_sql("ct", "city_key", "subregion_name", "delivery_subregion_name", "'Invalid'")},
       b.account_opened_date
FROM b
LEFT JOIN b bt ON bt.customer_id = b.bill_to_customer_key
LEFT JOIN cc ON cc.k = b.customer_category_key
LEFT JOIN bg ON bg.k = b.buying_group_key
LEFT JOIN pp p1 ON p1.person_key = b.primary_contact_person_key
LEFT JOIN pp p2 ON p2.person_key = b.alternate_contact_person_key
LEFT JOIN dm ON dm.delivery_method_key = b.delivery_method_key
LEFT JOIN ct ON ct.city_key = b.delivery_city_key
LEFT JOIN mem m ON m.customer_id = b.customer_id
"""
