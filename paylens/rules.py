"""Business constants shared by the jobs.

Values here must match the programme rules as published to merchants, so they
are written out plainly.  Money on the merchant side is stored as VND x 10^5,
on the wallet side as VND x 10^6.
"""

from __future__ import annotations

# Business day is UTC+7.  Epoch columns are shifted by this many seconds.
LOCAL_OFFSET_S = 7 * 3600
# Top-up timestamps are stored as a UTC+8 wall clock; one hour back is UTC+7.
TOPUP_CLOCK_SHIFT_H = -1
# Bank-link times read as a UTC+8 wall clock (printer rebate periods).
UTC8_OFFSET_S = 8 * 3600

# Money scales.
MERCHANT_MONEY_SCALE = 100_000        # stored merchant amounts per VND
WALLET_MONEY_SCALE = 1_000_000        # stored wallet amounts per VND
VND_PER_USD_MERCHANT = 23_000
VND_PER_USD_WALLET = 23_250.0

# Codes.
NETWORK_SOURCE = 60000                # merchant.merchant_source of network shops
CHAIN_STORE_TYPE = 3                  # merchant.m_type of chain stores
ACTIVE_STATUS = 1                     # merchant.m_status of active shops
OWNER_ROLE = 1                        # merchant_user.role of owners
AGENT_ROLE = 3                        # merchant_user.role of sales agents
TOPUP_SUCCESS = 4                     # topup_txn.status of a successful movement
TOPUP_TYPE = 1                        # topup_txn.type of a top-up
CASH_COLLECTION_TYPE = 5              # topup_txn.type of a cash collection
GIRO_CHANNEL = 1                      # topup_txn.topup_channel of a linked-bank top-up
BANK_TRANSFER_CHANNELS = (2, 3)
LINKED_STATUS = 2                     # bank_account.status of a live link
LINK_CHANGED_STATUSES = (3, 4)
IGNORED_LINK_STATUSES = (1, 5)
WALLET_COMPLETED = 8                  # wallet_order.status of a completed order
LOGIN_ACTION = 0                      # login_log.action of a login

# Sales region by agent.region; anything else (or no agent) is South.
REGION_NAMES = {2: "North", 3: "Central"}
DEFAULT_REGION = "South"

# Status texts of merchant orders.
COMPLETED = "Completed"
REFUND_STATUSES = ("Refunded", "PartialRefund")
FINISHED_STATUSES = ("Completed", "Refunded", "PartialRefund")

# Carrier text of the e-wallet product, stored composed (NFC).
VI_VIET = "Ví Việt"
GARENA = "Garena"

# Smallest bill counted by the bill bonuses, in VND.
MIN_BILL_VND = 20_000

# Merchant ids barred from the bill bonuses.
BILL_BONUS_BLOCKLIST = (
    2000005, 2000006, 2000015, 2000014, 2016945, 2013241,
    2000017, 2014288, 2020316, 2000008, 2000004,
)

# Big-city rate card of the electricity and water bonuses.
BIG_CITIES = ("TP Hồ Chí Minh", "Hà Nội", "Hà Tây")
# Provinces with the per-10-bills water rate.
WATER_PROVINCES = (
    "Kiên Giang", "Tiền Giang", "Nghệ An", "Bắc Giang", "Quảng Trị",
    "Ninh Bình", "Cần Thơ", "Bạc Liêu", "Hải Phòng", "Khánh Hòa",
)

# Cities of the printer rebate's special area.
PRINTER_SPECIAL_AREA = (
    "TP Hồ Chí Minh", "Hà Nội", "Bắc Giang", "Nghệ An", "Bình Định",
    "Đồng Nai", "Tiền Giang", "Trà Vinh", "Cà Mau", "Hậu Giang",
)
# Printer products and their rebate terms.
BLUETOOTH_PRINTER = "Máy in Bluetooth"

# Default run parameters of the programmes.
DEFAULT_MONTH = "2020-10"
DEFAULT_AS_OF = "2020-11-10"
DEFAULT_RUN_TIME = "2020-11-10 12:00:00"
FUNDED_SALES_LINK_CUTOFF = "2020-10-01"


# Opt-in corrections.  By default the programmes reproduce the published
# figures, including a few rules that look like mistakes; each affected job
# takes ``corrected=True`` to apply the fix instead:
# - game_growth_bonus: the top class steps by 50M, the size of its band,
#   instead of 500M;
# - linked_topup_total, reactivation_bonus, first_topup_bonus: a top-up counts
#   once, not once per matching bank-link row;
# - wallet in-app cost: the 2 % airtime rate applies to 10,000 VND top-ups and
#   3 % to larger ones (the published rule compares with an integer 0);
# - printer rebate periods: five contiguous 30-day periods without gaps;
# - merged daily report: finance and telco totals without their children,
#   Viettel value matched on 'Viettel', electricity categories only under BILL.
GAME_TOP_CLASS_STEP_CORRECTED = 50_000_000
AIRTIME_10K_VND = 10_000
