"""Product-catalog transforms: product list, feed de-duplication, health and overlay scores.

The product list moves between shapes (an object holding ``products`` or
``items``, a bare array, or top-level lists), and some rules depend on the
JSON type of a value (the number 0 is falsy but the text "0" is not;
``approved`` must be exactly JSON false).  The list is therefore read in two
steps: first as the JSON text of each product, which may add up to any size,
then each product as a Variant of its own.  Health metrics de-duplicate products by key, which is
a grouped aggregation on (snapshot, key); the overlay score needs no
de-duplication and is computed inside the row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_AS_OF
from ledgerlens.functions.normalize import utc_instant, utrim, written_date

SNAP = ("object_id", "client_key", "platform", "generation")
# Availability texts and their stock value.
STOCK_VALUE = {"in stock": 1.0, "preorder": 0.5, "backorder": 0.5}
# Destination statuses that reject a product.
REJECTED_STATUSES = ("disapproved", "inactive")
HEALTH_WEIGHTS = (0.75, 0.25)
OVERLAY_WEIGHTS = (0.70, 0.30)
OVERLAY_LOW_STATUS = 0.70
OVERLAY_LOW_STOCK = 0.60


def _get(v: Column, path: str, typ: str | None = None) -> Column:
    return F.try_variant_get(v, path, typ) if typ else F.try_variant_get(v, path, "variant")


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _nonempty_array(v: Column) -> Column:
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(F.coalesce(F.size(arr), F.lit(0)) > 0, arr)


def _filled(text: Column) -> Column:
    """The JSON text of an array that has elements, else NULL."""
    return F.when(text.startswith("[") & (text != "[]"), text)


def _product_texts(doc: Column, inner: Column) -> Column:
    """The JSON text of every product of a catalog document, whatever shape its list has; NULL without a list.

    ``inner`` holds the lists of a product list that is an object.
    """
    products = doc["metrics"]["products"]
    chosen = (
        F.when(~F.coalesce(F.map_contains_key(doc["metrics"], "products"), F.lit(False)), F.lit(None))
        .when(products.startswith("{"), F.coalesce(_filled(inner["products"]), _filled(inner["items"])))
        .when(products.startswith("["), products)
        .otherwise(F.coalesce(_filled(doc["products"]), _filled(doc["items"])))
    )
    return F.from_json(chosen, "array<string>")


def catalog_products(docs: DataFrame) -> DataFrame:
    """One row per product of every accepted catalog snapshot, with its 0-based position."""
    listed = F.col("doc.metrics")["products"]
    docs = docs.withColumn("inner", F.from_json(F.when(listed.startswith("{"), listed), "products string, items string"))
    # Parsed before they are unnested: a later filter then uses the parsed product and doesn't parse its text again.
    parsed = F.transform(_product_texts(F.col("doc"), F.col("inner")), F.try_parse_json)
    return docs.select(*SNAP, F.posexplode(parsed).alias("position", "p")).select(
        *SNAP, "position", "p",
        _text(F.col("p"), "$.source").alias("source"),
        _text(F.col("p"), "$.offerId").alias("offer_id"),
        _text(F.col("p"), "$.id").alias("id"),
    )


def _feed_products(products: DataFrame) -> DataFrame:
    """Feed products only, keyed by trimmed offer id (else id)."""
    key = F.when(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""), utrim(F.col("offer_id"))).otherwise(
        utrim(F.col("id"))
    )
    return products.where(F.lower("source") == "feed").withColumn("product_key", key).where(
        F.col("product_key").isNotNull() & (F.col("product_key") != "")
    )


def catalog_dedup(products: DataFrame) -> DataFrame:
    """Feed products by key; the first occurrence wins."""
    first = F.min_by(F.struct("position", "p"), F.col("position"))
    return _feed_products(products).groupBy(*SNAP, "product_key").agg(first.alias("f")).select(
        *SNAP, "product_key", "f.position", "f.p"
    )


def non_blank(c: Column) -> Column:
    """Non-NULL text containing a character other than Unicode white space."""
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def truthy(v: Column) -> Column:
    """JSON truthiness of a Variant value: NULL, null, '', 0 and false are falsy; the text '0' is truthy."""
    typ = _variant_type(v)
    num = F.try_variant_get(v, "$", "double")
    falsy = (
        v.isNull()
        | (typ == "VOID")
        | ((typ == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | ((typ == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False)))
        | F.coalesce((typ != "STRING") & (typ != "BOOLEAN") & (num == 0), F.lit(False))
    )
    return ~F.coalesce(falsy, F.lit(True))


def _price_ok(p: Column) -> Column:
    currency = _text(p, "$.price.currency")
    return truthy(_get(p, "$.price.value")) & F.coalesce(currency != "", F.lit(False))


def _availability(p: Column) -> Column:
    return F.lower(utrim(F.coalesce(_text(p, "$.availability"), F.lit(""))))


def _stock_value(a: Column) -> Column:
    out = F.lit(0.0)
    for text, value in STOCK_VALUE.items():
        out = F.when(a == text, F.lit(value)).otherwise(out)
    return out


def publishable(p: Column) -> Column:
    """Title, link and image link are non-blank, the price value truthy and the currency non-empty."""
    return (non_blank(_text(p, "$.title")) & non_blank(_text(p, "$.link")) & non_blank(_text(p, "$.imageLink"))
            & _price_ok(p))


def approved(p: Column) -> Column:
    """No issue of severity 'error' and no destination approved exactly false or disapproved/inactive."""
    issues = F.try_variant_get(p, "$.issues", "array<variant>")
    statuses = _nonempty_array(_get(p, "$.destinationStatuses"))
    dests = F.coalesce(statuses, F.try_variant_get(p, "$.destinations", "array<variant>"))
    bad_issue = F.exists(issues, lambda i: F.lower(_text(i, "$.severity")) == "error")

    def bad_dest(d):
        a = _get(d, "$.approved")
        exact_false = (_variant_type(a) == "BOOLEAN") & ~F.try_variant_get(a, "$", "boolean")
        return F.coalesce(exact_false, F.lit(False)) | F.coalesce(
            F.lower(_text(d, "$.status")).isin(*REJECTED_STATUSES), F.lit(False)
        )

    return ~(F.coalesce(bad_issue, F.lit(False)) | F.coalesce(F.exists(dests, bad_dest), F.lit(False)))


def product_checks(dedup: DataFrame) -> DataFrame:
    """Publishable, availability, stock value and approval of every de-duplicated feed product."""
    a = _availability(F.col("p"))
    return dedup.select(
        *SNAP, "product_key", "position",
        publishable(F.col("p")).alias("publishable"),
        a.isin(*STOCK_VALUE).alias("available"),
        _stock_value(a).alias("inventory"),
        approved(F.col("p")).alias("approved"),
    )


def checked_products(products: DataFrame) -> DataFrame:
    """``product_checks`` of the de-duplicated feed products, checked first so that no product body is shuffled."""
    checks = product_checks(_feed_products(products))
    values = [c for c in checks.columns if c not in (*SNAP, "product_key")]
    first = F.min_by(F.struct(*values), "position")
    return checks.groupBy(*SNAP, "product_key").agg(first.alias("f")).select(*SNAP, "product_key", "f.*")


def catalog_history(checks: DataFrame, uploads: DataFrame) -> DataFrame:
    """Since when each product has been sellable, blocked or missing, from ``checked_products`` of all snapshots.

    ``uploads`` gives the upload time of each object. Snapshots without a feed product are not in ``checks`` and end
    nothing. A gap between two listings becomes one row, however many snapshots it spans.
    """
    client = Window.partitionBy("client_key").orderBy("generation", "object_id")
    snapshots = checks.select("object_id", "client_key", "generation").distinct().join(uploads.select("object_id", "uploaded_at"), "object_id")
    number = F.row_number().over(client).cast("bigint")
    point = F.struct(number.alias("number"), "generation", F.col("uploaded_at").alias("valid_from"))
    total = F.count(F.lit(1)).over(Window.partitionBy("client_key"))
    snapshots = snapshots.withColumn("at", point).select("object_id", "at", F.lead("at").over(client).alias("next"), total.alias("total"))

    sellable = F.col("publishable") & F.col("available") & F.col("approved")
    product = Window.partitionBy("client_key", "product_key")
    by_number = product.orderBy("at.number")
    end = F.col("total") + 1
    listed = checks.join(snapshots, "object_id").withColumn("status", F.when(sellable, "sellable").otherwise("blocked"))
    gone = F.coalesce(F.lead("at.number").over(by_number), end) > F.col("at.number") + 1
    here, missing = F.struct("at", "status"), F.struct(F.col("next").alias("at"), F.lit("missing").alias("status"))
    states = listed.withColumn("gone", gone).select(
        "client_key", "product_key", "total", F.explode(F.when(F.col("gone"), F.array(here, missing)).otherwise(F.array(here))).alias("s")
    ).select("client_key", "product_key", "total", "s.*")
    starts = states.withColumn("before", F.lag("status").over(by_number)).where(~F.col("before").eqNullSafe(F.col("status")))
    after = F.lead("at").over(by_number)
    return starts.withColumn("after", after).select(
        "client_key", "product_key", "at.generation", "status", "at.valid_from", F.col("after.valid_from").alias("valid_to"),
        (F.coalesce("after.number", end) - F.col("at.number")).alias("snapshots"))


def _as_of_date(doc: Column, today: dt.date) -> Column:
    return F.coalesce(written_date(doc["endDate"]), F.to_date(utc_instant(doc["fetched_at"])), F.lit(today))


def catalog_metrics(docs: DataFrame, checks: DataFrame, today: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Catalog health per accepted catalog snapshot; no products gives zeros."""
    ok = F.col("publishable") & F.col("available") & F.col("approved")
    per = checks.groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count_if(ok).alias("ok"),
        F.sum(F.when(ok, F.col("inventory")).otherwise(0.0)).alias("inv"),
        F.count_if(ok & (F.col("inventory") == 1.0)).alias("in_stock"),
    )
    base = docs.select(
        *SNAP,
        _as_of_date(F.col("doc"), today).alias("as_of_date"),
        utc_instant(F.col("doc.fetched_at")).alias("fetched_at"),
    )
    j = base.join(per, "object_id", "left").fillna({"n_products": 0, "ok": 0, "inv": 0.0, "in_stock": 0})
    share = F.when(F.col("n_products") > 0, F.col("ok") / F.col("n_products")).otherwise(0.0)
    inv = F.when(F.col("ok") > 0, F.col("inv") / F.col("ok")).otherwise(0.0)
    stock = F.when(F.col("ok") > 0, F.col("in_stock") / F.col("ok")).otherwise(0.0)
    wo, wi = HEALTH_WEIGHTS
    return j.select(
        *SNAP, "as_of_date", "fetched_at", F.col("n_products").cast("bigint").alias("n_products"),
        share.alias("product_status_ok_share"), inv.alias("inventory_score"), stock.alias("in_stock_share"),
        (F.lit(wo) * share + F.lit(wi) * inv).alias("merchant_basic"),
    )


def catalog_overlay(docs: DataFrame) -> DataFrame:
    """Overlay score of every accepted catalog snapshot, from ``metrics.products.products`` only.

    No feed filter, de-duplication or approval check; a price is required
    only for feed items; all shares are over every product.
    """
    products = F.col("doc.metrics")["products"]
    listed = F.from_json(F.when(products.startswith("{"), products), "products string")["products"]
    items = F.coalesce(F.from_json(_filled(listed), "array<string>"), F.array().cast("array<string>"))

    def grade(text):
        p = F.try_parse_json(text)
        a = _availability(p)
        feed = F.coalesce(F.lower(utrim(_text(p, "$.source"))) == "feed", F.lit(False))
        ok = (non_blank(_text(p, "$.title")) & non_blank(_text(p, "$.link")) & non_blank(_text(p, "$.imageLink"))
              & a.isin(*STOCK_VALUE) & (~feed | _price_ok(p)))
        return F.struct(ok.alias("ok"), _stock_value(a).alias("inv"))

    graded = F.transform(items, grade)
    n = F.size(graded)
    ok_n = F.aggregate(graded, F.lit(0.0), lambda acc, g: acc + F.when(g["ok"], 1.0).otherwise(0.0))
    inv_sum = F.aggregate(graded, F.lit(0.0), lambda acc, g: acc + g["inv"])
    stock_n = F.aggregate(graded, F.lit(0.0), lambda acc, g: acc + F.when(g["inv"] == 1.0, 1.0).otherwise(0.0))
    def share(x):
        return F.when(n > 0, x / n)

    out = docs.select(*SNAP, n.cast("bigint").alias("n_products"), share(ok_n).alias("ok_share"),
                      share(inv_sum).alias("inventory_score"), share(stock_n).alias("in_stock_share"))
    has = F.col("n_products") > 0
    wo, wi = OVERLAY_WEIGHTS
    flags = F.when(~has, F.array(F.lit("mc_missing"))).otherwise(F.array_compact(F.array(
        F.when(F.col("ok_share") < OVERLAY_LOW_STATUS, F.lit("mc_low_status")),
        F.when(F.col("in_stock_share") < OVERLAY_LOW_STOCK, F.lit("mc_low_stock")),
    )))
    return out.select(
        *SNAP, "n_products",
        F.when(has, F.col("ok_share")).alias("ok_share"),
        F.when(has, F.col("inventory_score")).alias("inventory_score"),
        F.when(has, F.col("in_stock_share")).alias("in_stock_share"),
        F.when(has, F.lit(wo) * F.col("ok_share") + F.lit(wi) * F.col("inventory_score")).alias("merchant01"),
        flags.alias("flags"),
    )
