"""Generate a small synthetic marketplace dataset with a wide range of data quality issues.

Values are sampled from short lists so that ties, duplicates and boundary cases are frequent.
"""

import random
from datetime import date, timedelta

from tests.support import local_ms

DAY_MS = 86_400_000
ORDER_IDS = range(5_000_000_000, 5_000_000_600)
MERCHANT_IDS = range(8_000_000_000, 8_000_000_024)
DEAL_IDS = range(9_000_000_000, 9_000_000_014)
DAYS = [
    date(2024, 1, 1) + timedelta(days=n)
    for n in (0, 1, 2, 7, 28, 29, 56, 59, 60, 89, 90, 91)
]
DAYS += [date(2024, 5, 31), date(2024, 6, 29), date(2024, 6, 30), date(2024, 7, 1)]
CITIES = ["Ashby", "Ashby", "ashby ", "Brook", ""]
PROMO_CODES = [
    "SAVE",
    "save ",
    " Save",
    "SAVE",
    "GIFT",
    "",
    "  ",
    "NULL",
    'a,"b"\\',
    "x\r\ny\n",
    "छूट",
]


def generate_messy_sources(seed):
    """Return generated rows for every source, keyed by table name."""
    rng = random.Random(seed)

    def pick(values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(list(values))

    def pick_skewed(values):
        return values[0] if rng.random() < 0.3 else pick(values)

    def make_records(max_count, **field_generators):
        def make_record():
            return pick(
                [{name: generate() for name, generate in field_generators.items()}]
            )

        return pick([[make_record() for _ in range(rng.randint(0, max_count))]])

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def pick_order_timestamp():
        midnight = local_ms(str(rng.choice(DAYS)))
        valid_timestamp = midnight + rng.choice(
            [0, 0, 1, 1_800_000, 3_600_000, 3_600_001, DAY_MS - 1]
        )
        return pick(
            [valid_timestamp] * 40 + [0, -DAY_MS, -19_800_001, valid_timestamp // 1000]
        )

    def make_messy_id(numeric_id):
        return pick(
            [str(numeric_id)] * 12 + [f" {numeric_id}", f"0{numeric_id}", "x"],
            null_rate=0,
        )

    headers = [
        {
            "orderid": orderid,
            "customerid": pick_skewed(range(1, 45)),
            "source": pick(["web", "ios", "Web", ""]),
            "ispaid": pick("tttttffT"),
            "totalprice": pick([0, 999, 1000, 2500, 4_000_000_007]),
            "payable": pick([-100, 0, 900, 999, 1000]),
            "createdat": pick_order_timestamp(),
            "promocode": pick(PROMO_CODES, null_rate=0.3),
        }
        for orderid in ORDER_IDS[:-20]
    ]
    lines = [
        {
            "orderid": orderid,
            "orderlineid": 10 * orderid + rng.choice([0, 1, 2, 3, 10]),
            "unitprice": pick([-5, 0, 333, 999, 1000, 1000, 6_000_000_001]),
            "flatcommission": pick([0, 77, 150], null_rate=0.6),
            "marginpercentage": pick([0, 7, 33]),
            "status": pick([13, 14, 14, 15, 15, 16, 17, 99]),
            "merchantid": pick_skewed(MERCHANT_IDS),
            "dealid": pick_skewed(DEAL_IDS),
            "cashbackamount": pick([0, 15, 101], null_rate=0.3),
        }
        for orderid in rng.choices(ORDER_IDS, k=1500)
    ]
    bom = [
        {"orderid": orderid, "cashbackamount": pick([-250, 0, 101, 250], null_rate=0.2)}
        for orderid in rng.choices(ORDER_IDS, k=300)
    ]
    payments = [
        {
            "orderid": pick(ORDER_IDS),
            "transactiontype": pick([1, 2, 2, 2, 3]),
            "paymentmode": pick_skewed(range(10)),
            "failurereason": pick([1, 2, 3], null_rate=0.5),
            "status": pick([21, 22, 22, 23, 23, 23, 24]),
            "paymentflag": pick([1, 2, 2, 2, 2, 2]),
        }
        for _ in range(2000)
    ]
    merchants = [
        {
            "merchantid": merchantid,
            "name": pick(
                [
                    "Blue Cafe",
                    " blue cafe",
                    "Blue Café",
                    "Blu Cafe",
                    "Red Spa",
                    "",
                    "ab",
                ]
            ),
            "ispublished": (
                pick([True] * 5 + [False]) if merchantid != MERCHANT_IDS[0] else True
            ),
            "redemptionaddress": pick([{"citytown": pick(CITIES)}]),
        }
        for merchantid in MERCHANT_IDS[:-3]
    ]
    mappings = [
        {
            "id": make_messy_id(rng.choice(DEAL_IDS[:-1])),
            "type": pick(["deal"] * 8 + ["Deal", "offer"]),
            "mappings": pick(
                [
                    {
                        "merchant": make_records(
                            4,
                            id=lambda: pick([make_messy_id(pick_skewed(MERCHANT_IDS))]),
                        ),
                        "chain": make_records(
                            2, id=lambda: pick(f"K{n}" for n in range(60))
                        ),
                        "businessaccount": make_records(
                            2, id=lambda: pick(["K1", "é", "Z", "a"])
                        ),
                    }
                ]
            ),
        }
        for _ in range(30)
    ]
    offers = [
        {
            "_id": dealid,
            "offers": pick(
                [{"units": make_records(3, otype=lambda: pick(["RAF", "raf"]))}]
            ),
        }
        for dealid in DEAL_IDS[:-2]
    ]
    deals = [
        {
            "_id": dealid,
            "categoryid": pick(["SPA", "DINING", "spa"]),
            "units": make_records(3, contracttype=lambda: pick(["PAL", "PRE", "pal"])),
        }
        for dealid in [*DEAL_IDS[:-4], *DEAL_IDS[-2:]]
    ]

    def make_review():
        order_line = rng.choice(lines)
        vouchers = make_records(
            3,
            orderid=lambda: pick([order_line["orderid"]] * 4 + [rng.choice(ORDER_IDS)]),
            dealid=lambda: pick([order_line["dealid"]] * 4 + [rng.choice(DEAL_IDS)]),
        )
        has_external_reviews = order_line["merchantid"] in (None, *MERCHANT_IDS[1:8])
        external_sites = ["ZOMATO", "TRIPADVISOR"] if has_external_reviews else []
        return {
            "tomemberid": order_line["merchantid"],
            "source": pick(["INHOUSE"] * 8 + ["inhouse", "ZOMATO "] + external_sites),
            "rating": pick([-1, 0, 1, 2, 3, 4, 4, 5, 5, 10]),
            "ratingcontext": pick([{"vouchers": vouchers}]),
        }

    reports = [
        {
            "reporting_date": rng.choice(DAYS[1:-1])
            + timedelta(rng.choice([-2, -1, 0, 0, 0])),
            "deal_id": pick_skewed(DEAL_IDS),
            "merchant_id": pick_skewed(MERCHANT_IDS),
            "outlet_live_status": pick(
                ["Live Outlet"] * 3 + ["live outlet", "Closed Outlet"]
            ),
        }
        for _ in range(900)
    ]

    def make_voucher_event():
        event_time = local_ms(str(rng.choice(DAYS))) + rng.choice([-1, 0, 0, 1])
        return {
            "orderlineid": rng.choice(lines[: rng.choice([3, 300])])["orderlineid"],
            "status": pick([14, 15, 15, 15, 16, 17, 99]),
            "changedat": pick([event_time] * 20 + [event_time // 1000]),
            "receivedat": event_time
            + rng.choice([-1, 0, 5, DAY_MS, 3 * DAY_MS, 3 * DAY_MS + 1]),
        }

    return {
        "order_header": with_duplicates(headers),
        "order_line": with_duplicates(lines),
        "order_bom": with_duplicates(bom),
        "payment_transaction": with_duplicates(payments),
        "merchant": with_duplicates(merchants),
        "deal_mapping": with_duplicates(mappings),
        "offer": offers,
        "deal": deals,
        "ratings_and_reviews": with_duplicates([make_review() for _ in range(700)]),
        "outlets_open_with_deals": with_duplicates(reports),
        "voucher_event": with_duplicates([make_voucher_event() for _ in range(900)]),
    }
