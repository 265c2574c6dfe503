"""Product and channel labels as ordered CASE expressions.

Labels use exact, case-sensitive text; NULL never matches a rule, so a NULL
input falls through to the default label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- merchant side

def product_group(show="product_show_name", category="category_name") -> Column:
    """Report product group of a merchant order, first match wins."""
    show, category = _col(show), _col(category)
    return (F.when(show == "Games", "Game")
            .when(category == "Utilities", "Bill")
            .when(category == "Telco", "Telco")
            .otherwise("Others"))


def product_label(carrier="carrier_name", show="product_show_name", category="category_name") -> Column:
    """Report product of a merchant order, first match wins, independent of the group."""
    carrier, show, category = _col(carrier), _col(show), _col(category)
    return (F.when(carrier == "Garena", "Game_GPPC")
            .when(show == "Games", "Game_Other")
            .when(show == "Financial Services", "Bill_Fin")
            .when(show == "Electricity", "Bill_Electricity")
            .when(show == "Water", "Bill_Water")
            .when(category == "Utilities", "Bill_Other")
            .when(category == "Telco", "Telco")
            .otherwise("Others"))


def segment_predicates(chain_col: str = "m_type") -> dict[str, Column]:
    """The network's overlapping daily product segments, in report order.

    Each value is a boolean Column over an order joined to its merchant; NULL
    means no match.  The "total" segment is added by the caller because it
    depends on the order status.
    """
    cat = F.col("category_name")
    show = F.col("product_show_name")
    car = F.col("carrier_name")
    fin = (cat == "Utilities") & (show == "Financial Services")
    telco = cat == "Telco"
    gppc = (cat == "Voucher") & (car == "Garena")
    return {
        "gppc": gppc,
        "gppc_chainstore": gppc & (F.col(chain_col) == 3),
        "fin": fin,
        "home": fin & (car == "Home Credit"),
        "fe": fin & (car == "FE Credit"),
        "acs_ocb": fin & car.isin("ACS Credit", "OCB Credit"),
        "otherfin": fin & ~car.isin("Home Credit", "FE Credit", "ACS Credit", "OCB Credit"),
        "elec": (cat == "Utilities") & (show == "Electricity"),
        "water": (cat == "Utilities") & (show == "Water"),
        "otherbills": (cat == "Utilities") & show.isin("Telco Postpaid", "Internet"),
        "telco": telco,
        "mobi": telco & (car == "Mobifone"),
        "vina": telco & (car == "Vinaphone"),
        "viettel": telco & (car == "Viettel"),
        "othertelco": telco & ~car.isin("Vinaphone", "Mobifone", "Viettel"),
        "othergames": (cat == "Voucher") & ~car.isin("Garena"),
        "ViViet": (cat == "E-wallet") & car.isin("Ví Việt"),
        "otherproducts": cat == "Printer",
    }


SEGMENTS = ("gppc", "gppc_chainstore", "fin", "home", "fe", "acs_ocb", "otherfin", "elec", "water",
            "otherbills", "telco", "mobi", "vina", "viettel", "othertelco", "othergames", "ViViet",
            "otherproducts")


# ------------------------------------------------------------------ wallet side

def _in_ranges(col: Column, spec) -> Column:
    """Membership in a list of ids and inclusive (lo, hi) ranges."""
    singles = [v for v in spec if not isinstance(v, tuple)]
    ranges = [v for v in spec if isinstance(v, tuple)]
    cond = col.isin(*singles) if singles else F.lit(False)
    for lo, hi in ranges:
        cond = cond | col.between(lo, hi)
    return cond


# Wallet categories by payment_channel_id, checked in this order.
WALLET_TELCO = [(20111, 20115), (30101, 30105), 30350, 30351]
WALLET_BILL_FIN = [32033, 32034, 32037, (32078, 32081), (32148, 32150), 32158]
WALLET_GPPC = [20001, 20002, 24001, 24004, 24008, 24009, 30024, 310004, 310009]
WALLET_FOODY = [310005, 310007, 310021, 310028, 310029, 310039]
WALLET_VCARD = [21030]
WALLET_OCHA = [310010, 310053, 310054]
WALLET_OTHER_GAMES = [(30002, 30023)]
SHOP_PARTNER_CHANNEL = 500001
P2P_CHANNEL = 21001
QR_CHANNEL = 21071
CINEMA_CHANNEL = 35001


def wallet_category(channel="payment_channel_id") -> Column:
    """Business category of a wallet order from its payment channel id."""
    ch = _col(channel)
    bill_fin = _in_ranges(ch, WALLET_BILL_FIN)
    return (F.when(_in_ranges(ch, WALLET_TELCO), "telco")
            .when(ch.cast("string").startswith("32") & ~bill_fin, "bill_uti")
            .when(bill_fin, "bill_fin")
            .when(_in_ranges(ch, WALLET_GPPC), "gppc")
            .when(_in_ranges(ch, WALLET_FOODY), "foody")
            .when(_in_ranges(ch, WALLET_VCARD), "virtual card")
            .when(_in_ranges(ch, WALLET_OCHA), "ocha")
            .when(_in_ranges(ch, WALLET_OTHER_GAMES), "other_games")
            .when(ch == SHOP_PARTNER_CHANNEL, "shop_partner")
            .when(ch == P2P_CHANNEL, "P2P")
            .when(ch == QR_CHANNEL, "QR")
            .when(ch == CINEMA_CHANNEL, "bhd")
            .otherwise("other"))


# Channels whose orders are not consumer traffic (test, internal and
# operational flows).
TRAFFIC_EXCLUDED_TOPUP = [11100, (13002, 13004), (13009, 13011), 13103]
TRAFFIC_EXCLUDED_PAYMENT = [
    21000, (21002, 21009), 21011, (21031, 21035), 21039, 21070, 21074, 31000, 31001,
    100001, 110012, (210001, 210011), (210013, 210018), 310001, 310002,
    379001, 379003, 379004, 379017, 379041, 379043, 379047, (999991, 999993),
    10200077, 10200086, 10200092, 10200097, (11000001, 11000003),
    100021011, (100021013, 100021029), (100021040, 100021043),
]
# Channels excluded when looking for a user's first purchase.
BUYER_EXCLUDED_TOPUP = [11001, 11100, (13002, 13004), (13009, 13011), 13103]
BUYER_EXCLUDED_PAYMENT = [(21000, 21009), 21011, 21070, 21074, 31000, 31001]


def not_in_ranges(col, spec) -> Column:
    """True when a non-NULL value is outside the listed ids and ranges."""
    c = _col(col)
    return c.isNotNull() & ~_in_ranges(c, spec)


def real_memo(memo="memo") -> Column:
    """Memo is present and is not the literal test marker."""
    m = _col(memo)
    return m.isNotNull() & (m != "test")


# Funding sources by topup_channel_id.
FUNDING_SOURCES = {
    "credit": [10004],
    "giro": [(13400, 13451)],
    "cash": [11000, 11030],
}


def funding_is(source: str, channel="topup_channel_id") -> Column:
    return _in_ranges(_col(channel), FUNDING_SOURCES[source])


# In-app cost weights by payment channel when the order carries an item id.
INAPP_RATES = [
    ((20111, 30102), 0.954),
    ((20112, 30103), 0.956),
    ((20114,), 0.94),
    ((30104,), 0.93),
]
DISCOUNTED_AIRTIME = (20115, 30101)


def region_name(region="region") -> Column:
    """Sales region name from an agent region code; anything else is South."""
    r = _col(region)
    return F.when(r == 2, "North").when(r == 3, "Central").otherwise("South")
