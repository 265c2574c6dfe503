"""Consumer wallet operators: traffic filters, categories, JSON partner tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions import labels as L
from paylens.functions.timecols import epoch_day, idiv

PARTNER_PATH = "$.payment.__private__.partner.partner_reference_mct"
PARTNER_FOOD_REFERENCE = "3"


def wallet_usd(col) -> Column:
    """Stored wallet amount to USD: whole VND first, then the wallet rate."""
    c = F.col(col) if isinstance(col, str) else col
    return idiv(c, rules.WALLET_MONEY_SCALE) / F.lit(rules.VND_PER_USD_WALLET)


def wallet_vnd(col) -> Column:
    """Stored wallet amount to whole VND (truncated per row)."""
    c = F.col(col) if isinstance(col, str) else col
    return idiv(c, rules.WALLET_MONEY_SCALE)


def usd_of_vnd_sum(vnd_sum) -> Column:
    """USD of a sum of whole VND.

    Summing whole VND (exact integers) and dividing once gives the same value
    as summing per-row USD, up to rounding, but does not depend on the order
    in which partitions are added, so reruns give identical doubles.
    """
    return vnd_sum / F.lit(rules.VND_PER_USD_WALLET)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_valid(col="extra_data") -> Column:
    """True when the whole text is one JSON value, False when not, NULL for NULL text.

    Spark's JSON functions stop after the first value and ignore what follows.
    So the text is read as the first of two array items, the second being a
    hash of the text: trailing text either breaks the array or shifts the hash.
    Repeated keys in an object are valid.
    """
    c = F.col(col) if isinstance(col, str) else col
    mark = F.xxhash64(c).cast("string")
    items = F.from_json(F.concat(F.lit("["), c, F.lit(","), mark, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(c.isNotNull(), F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == mark), F.lit(False)))


def json_scalar(col, path: str) -> Column:
    """Scalar text at a JSON path; NULL for objects, arrays, missing paths or bad JSON."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.get_json_object(c, path)
    # Text that opens with a bracket is an object, an array, or a string that looks like one.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(c), path, "variant"))
    scalar = ~text.rlike(r"^[\[{]") | (kind == "STRING")
    return F.when(scalar & json_valid(c), text)


def traffic_channels_ok(df_topup="topup_channel_id", df_payment="payment_channel_id") -> Column:
    return (L.not_in_ranges(df_topup, L.TRAFFIC_EXCLUDED_TOPUP)
            & L.not_in_ranges(df_payment, L.TRAFFIC_EXCLUDED_PAYMENT))


def wallet_clean_orders(t) -> DataFrame:
    """Wallet orders that count as consumer traffic, once per order_id."""
    w = t.wallet_order
    tiny_partner = ((F.col("payment_channel_id") == L.SHOP_PARTNER_CHANNEL)
                    & (F.col("payment_payable_amount") < 100_000_000))
    kept = w.filter(L.real_memo() & traffic_channels_ok() & ~F.coalesce(tiny_partner, F.lit(False)))
    return (kept.dropDuplicates(["order_id"])
            .select("order_id", "uid", epoch_day("payment_valid_time").alias("pay_date"),
                    "topup_channel_id", "payment_channel_id",
                    wallet_usd("topup_payable_amount").alias("amount_usd")))


def wallet_clean_orders_full(t) -> DataFrame:
    """Clean orders with every column the daily reports need."""
    w = t.wallet_order
    tiny_partner = ((F.col("payment_channel_id") == L.SHOP_PARTNER_CHANNEL)
                    & (F.col("payment_payable_amount") < 100_000_000))
    kept = w.filter(L.real_memo() & traffic_channels_ok() & ~F.coalesce(tiny_partner, F.lit(False)))
    return (kept.dropDuplicates(["order_id"])
            .withColumn("pay_date", epoch_day("payment_valid_time"))
            .withColumn("amount_usd", wallet_usd("topup_payable_amount"))
            .withColumn("amount_vnd", wallet_vnd("topup_payable_amount"))
            .withColumn("category", L.wallet_category()))


def buyer_purchases(t) -> DataFrame:
    """Completed purchases that count towards a user's first purchase."""
    return t.wallet_order.filter(
        (F.col("status") == rules.WALLET_COMPLETED) & L.real_memo()
        & L.not_in_ranges("topup_channel_id", L.BUYER_EXCLUDED_TOPUP)
        & L.not_in_ranges("payment_channel_id", L.BUYER_EXCLUDED_PAYMENT))


def active_user_orders(t) -> DataFrame:
    """Orders counted for rolling wallet actives (QR and 21070 under 2,000 VND dropped)."""
    small_qr = (F.col("payment_channel_id").isin(21070, L.QR_CHANNEL)
                & (F.col("payment_payable_amount") < 2_000_000_000))
    return t.wallet_order.filter(L.real_memo() & traffic_channels_ok() & ~F.coalesce(small_qr, F.lit(False)))
