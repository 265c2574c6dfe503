"""Pairs of merchant accounts that look like the same shop.

Accounts match when they share a phone, or when both names and addresses are
alike.  Alike texts share one of their rarest three-character pieces: if two
sets have a similarity of t, then among the rarest n - t*n + 1 pieces of each
at least one is common.  Accounts meet only where that holds for the name and
for the address.  Marks of 128 bits rule out most meetings of unlike texts on
the spot; each remaining pair is then measured exactly.

Every join is a merge join by hint: Spark's estimates don't see how much the
pieces of a text outgrow it, and would send them whole to every task.
"""

from __future__ import annotations

import json
import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from paylens.operators.merchants import network_merchants, owners
from paylens.plans.common import job_of
from paylens.session import ensure_checkpoint_dir

ALIKE_PERCENT = 60
PHONE_DIGITS = 9
PIECE_GROUPS = 4096
_MARKS = regex.compile(r"\p{Mn}+")
_OTHER = regex.compile(r"[^\p{L}\p{Nd}]+")


def plain_text(text: str) -> str:
    """Lower case without diacritics, with single spaces for all that is neither letter nor digit."""
    text = _MARKS.sub("", unicodedata.normalize("NFD", text.lower())).replace("đ", "d")
    return _OTHER.sub(" ", text).strip()


@F.pandas_udf(ArrayType(StringType()))
def trigrams(texts: pd.Series) -> pd.Series:
    """The distinct three-character pieces of each text's plain form, none for null."""
    plain = texts.map(plain_text, na_action="ignore")
    return plain.map(lambda t: sorted({t[i:i + 3] for i in range(len(t) - 2)}) if isinstance(t, str) else [])


def rarest(accounts: DataFrame, grams: str) -> Column:
    """The rarest pieces of each account, enough to meet all that are alike.

    Any common order of the pieces finds the same pairs; rare ones first saves meetings.  Pieces
    are counted in a fixed number of groups, so that the counts stay small however many there are.
    """
    def group(piece: Column) -> Column:
        return F.pmod(F.hash(piece), F.lit(PIECE_GROUPS))

    held = dict(accounts.select(F.explode(grams).alias("piece")).groupBy(group(F.col("piece"))).count().collect())
    counts = F.from_json(F.lit(json.dumps([held.get(g, 0) for g in range(PIECE_GROUPS)])), "array<bigint>")
    ordered = F.sort_array(F.transform(grams, lambda piece: F.struct(F.get(counts, group(piece)).alias("n"), piece.alias("key"))))
    size = F.size(grams)
    needed = size - F.ceil(size * ALIKE_PERCENT / 100.0 - 1e-9) + 1
    return F.slice(ordered["key"], F.lit(1), needed.cast("int"))


def marks(grams: str, word: int) -> Column:
    """Half of a text's marks: each piece sets one of 128 bits, of which ``word`` (0 or 1) holds 64."""
    return F.expr(f"aggregate({grams}, 0L, (s, g) -> s | if(pmod(xxhash64(g), 128) div 64 = {word}, "
                  "shiftleft(1L, int(pmod(xxhash64(g), 64))), 0L))")


def similarity(a: Column, b: Column) -> Column:
    """Common pieces by all pieces of two sets; 0 if either is empty."""
    both = F.size(F.array_intersect(a, b))
    return F.when(both > 0, both / (F.size(a) + F.size(b) - both)).otherwise(0.0)


def pairs_of(keyed: DataFrame, keys: list[str], condition: Column | None = None) -> DataFrame:
    """Pairs of merchants that have a row with equal keys, the smaller id first."""
    a, b = keyed.alias("a"), keyed.alias("b")
    on = F.col("a.merchant_id") < F.col("b.merchant_id")
    for k in keys:
        on = on & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    if condition is not None:
        on = on & condition
    return a.join(b.hint("merge"), on).select(F.col("a.merchant_id").alias("merchant_id_1"), F.col("b.merchant_id").alias("merchant_id_2")).distinct()


def may_be_alike(column: str) -> Column:
    """False only for sets that can't be alike: their sizes, or the marks that only one of them has, differ too much."""
    a, b = F.col(f"a.{column}_size"), F.col(f"b.{column}_size")
    differing = sum((F.bit_count(F.col(f"a.{column}_marks_{w}").bitwiseXOR(F.col(f"b.{column}_marks_{w}"))) for w in (0, 1)), F.lit(0))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * ALIKE_PERCENT) & (
        differing * (100 + ALIKE_PERCENT) <= (a + b) * (100 - ALIKE_PERCENT))


def duplicate_merchant_accounts(t) -> DataFrame:
    """Pairs of network merchants that share a phone or are alike in name and address."""
    ensure_checkpoint_dir(t.spark)
    merchants = network_merchants(t.merchant).select(F.col("id").alias("merchant_id"), "m_name", "address", "contact")
    accounts = merchants.select("merchant_id", trigrams("m_name").alias("name"), trigrams("address").alias("address")).checkpoint()

    looks = [c for text in ("name", "address") for c in (
        F.size(text).alias(f"{text}_size"), marks(text, 0).alias(f"{text}_marks_0"), marks(text, 1).alias(f"{text}_marks_1"))]
    keyed = accounts.select("merchant_id", *looks, *(rarest(accounts, text).alias(f"{text}_key") for text in ("name", "address")))
    for text in ("name", "address"):
        keyed = keyed.withColumn(f"{text}_key", F.explode(f"{text}_key"))
    # 32 bits do: the few unlike accounts that meet by equal hashes are measured like all others.
    keyed = keyed.withColumn("keys", F.hash("name_key", "address_key")).drop("name_key", "address_key")
    alike = pairs_of(keyed, ["keys"], may_be_alike("name") & may_be_alike("address"))

    numbers = merchants.select("merchant_id", F.col("contact").alias("phone")).unionAll(
        owners(t.merchant_user).join(merchants.select("merchant_id").hint("merge"), "merchant_id", "left_semi").select("merchant_id", "merchant_phone"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phones = numbers.filter(F.length(digits) >= PHONE_DIGITS).select(
        "merchant_id", F.right(digits, F.lit(PHONE_DIGITS)).alias("phone")).distinct()

    pairs = alike.withColumn("same_phone", F.lit(False)).unionAll(
        pairs_of(phones, ["phone"]).withColumn("same_phone", F.lit(True))).groupBy("merchant_id_1", "merchant_id_2").agg(
        F.max("same_phone").alias("same_phone"))
    for n in (1, 2):
        texts = accounts.select(*(F.col(c).alias(f"{c}_{n}") for c in ("merchant_id", "name", "address")))
        pairs = pairs.join(texts.hint("merge"), f"merchant_id_{n}")
    measured = pairs.select("merchant_id_1", "merchant_id_2", similarity(F.col("name_1"), F.col("name_2")).alias("name_similarity"),
                            similarity(F.col("address_1"), F.col("address_2")).alias("address_similarity"), "same_phone")
    return measured.filter(F.col("same_phone") | (F.least("name_similarity", "address_similarity") >= ALIKE_PERCENT / 100))


duplicate_merchant_accounts_job = job_of(duplicate_merchant_accounts)


# Reference SQL (DuckDB dialect) over all pairs of merchants.
DUPLICATE_MERCHANT_ACCOUNTS_SQL = r"""
WITH m AS (
    SELECT id, contact, trim(regexp_replace(replace(strip_accents(lower(m_name)), 'đ', 'd'), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS n,
           trim(regexp_replace(replace(strip_accents(lower(address)), 'đ', 'd'), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS a
    FROM merchant WHERE merchant_source = 60000 AND m_type <> 3),
g AS (SELECT id, list_distinct([n[i:i + 2] FOR i IN range(1, length(n) - 1)]) AS n, list_distinct([a[i:i + 2] FOR i IN range(1, length(a) - 1)]) AS a
      FROM m),
p AS (SELECT DISTINCT id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS phone
      FROM (SELECT id, contact AS phone FROM m UNION ALL SELECT merchant_id, phone FROM merchant_user JOIN m ON m.id = merchant_id WHERE role = 1)
      WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 9),
s AS (SELECT x.id AS merchant_id_1, y.id AS merchant_id_2,
             coalesce(len(list_intersect(x.n, y.n)) / nullif(len(list_distinct(x.n || y.n)), 0), 0) AS name_similarity,
             coalesce(len(list_intersect(x.a, y.a)) / nullif(len(list_distinct(x.a || y.a)), 0), 0) AS address_similarity
      FROM g x JOIN g y ON x.id < y.id),
f AS (SELECT DISTINCT q.id AS i, r.id AS j FROM p q JOIN p r ON q.phone = r.phone AND q.id < r.id)
SELECT s.*, f.i IS NOT NULL AS same_phone FROM s LEFT JOIN f ON f.i = merchant_id_1 AND f.j = merchant_id_2
WHERE f.i IS NOT NULL OR (name_similarity >= 0.6 AND address_similarity >= 0.6)
"""
