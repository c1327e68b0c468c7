"""Input tables for the tests. All ids, amounts and data quality issues are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import parse_rows


def worked_example():
    """Return tables covering two days in different weeks, small enough to verify by hand.

    S1 and O1 have duplicates with conflicting values. S3 and S4 tie as a user's first session,
    and S5 and S6 are anonymous. O2 is placed the day after its session starts, references an
    unknown product and has net above gross. O3 has no line items, O4 has no campaign, and O5
    has no matching session.
    """
    csv_by_table = {
        "shop_users": """
            user_id,signup_date,city_tier,segment,preferred_device
            U1,2025-06-01,1,premium,mobile
            U2,2025-06-15,2,value,desktop""",
        "products": """
            product_id,cost,category
            P1,60,Books
            P2,20,Fashion""",
        "web_sessions": """
            session_id,user_id,session_ts,device,channel,campaign_id
            S1,U1,2025-07-06 09:00:00, Mobile,Search ,C1
            S1,U2,2025-07-06 08:00:00,desktop,email,C2
            S2,U1,2025-07-06 23:50:00,mobile,SEARCH,C1
            S3,U2,2025-07-07 10:00:00,,email,C2
            S4,U2,2025-07-07 10:00:00,desktop,email,C2
            S5,,2025-07-07 11:00:00,mobile,search,
            S6,,2025-07-07 12:00:00,mobile,,C1""",
        "shop_orders": """
            order_id,session_id,user_id,order_ts,gross_amount,discount_amount,net_amount
            O1,S1,U1,2025-07-06 09:10:00,250,25,225
            O1,S1,U1,2025-07-06 09:10:00,999,0,999
            O2,S2,U1,2025-07-07 00:05:00,100,0,110
            O3,S3,U2,2025-07-07 10:10:00,80,8,72
            O4,S5,,2025-07-07 11:10:00,50,0,50
            O5,S9,U2,2025-07-07 13:00:00,100,0,100""",
        "order_items": """
            order_id,product_id,quantity,unit_price
            O1,P1,2,100
            O1,P2,1,50
            O2,P9,1,100
            O4,P2,1,50
            O5,P1,1,90""",
        "ad_spend": """
            date,campaign_id,channel,spend,impressions,clicks,promo_flag
            2025-07-06,C1,Search,200,1000,50,0
            2025-07-06,C1,Search,200,1000,50,0
            2025-07-06,C2,email,0,0,0,0
            2025-07-07,C1,search,100,500,20,1
            2025-07-07,C2,EMAIL,20,400,10,0""",
    }
    return {table: parse_rows(table, text) for table, text in csv_by_table.items()}


def messy(seed=7):
    """Generate tables with frequent nulls, duplicates, ties, orphan records and skewed keys.

    Timestamps lie on a coarse grid, so many tie or are exactly 30 days apart. Load dates are
    independent of export line numbers, so late-arriving rows often supersede earlier ones.
    """
    rng = random.Random(seed)
    start_date, num_days = date(2025, 12, 20), 110
    channels = ["search", "paid_social", "email", "referral", "organic", "radio", ""]

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def random_skewed_id(prefix, cardinality):
        """Return a random id, with one hot key accounting for a third of all draws."""
        return (
            f"{prefix}{42 if rng.random() < 1 / 3 else rng.randrange(cardinality):010d}"
        )

    def perturb_label(label):
        padding = ["", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}"]
        change_case = rng.choice([str.lower, str.upper, str.title])
        return maybe_null(
            rng.choice(padding) + change_case(label) + rng.choice(padding)
        )

    def random_amount(scale):
        cents = rng.choices(
            [0, -rng.randrange(scale * 20), rng.randrange(scale * 100)], [1, 1, 18]
        )[0]
        return maybe_null(
            Decimal(cents * (40 if rng.random() < 0.02 else 1)).scaleb(-2)
        )

    def random_date():
        return start_date + timedelta(rng.randrange(num_days))

    def random_timestamp():
        jitter = timedelta(
            hours=rng.choice([0, 2.5]), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return maybe_null(datetime.combine(random_date(), datetime.min.time()) + jitter)

    def add_load_metadata(rows):
        line_numbers = rng.sample(range(-50, 5 * len(rows)), len(rows))
        return [
            {**row, "line_no": n, "loaded_on": random_date()}
            for row, n in zip(rows, line_numbers)
        ]

    def make_spend_row(spend_date, campaign):
        return {
            "date": spend_date,
            "campaign_id": f"C{campaign}",
            "channel": perturb_label(channels[campaign % len(channels)]),
            "spend": random_amount(30 * (1 + campaign)),
            "impressions": maybe_null(rng.randrange(-5, 500)),
            "clicks": maybe_null(rng.randrange(-1, 20)),
            "promo_flag": maybe_null(int(rng.random() < 0.02), 0.3),
        }

    sessions = [
        {
            "session_id": random_skewed_id("S", 1500),
            "user_id": maybe_null(random_skewed_id("U", 120)),
            "session_ts": random_timestamp(),
            "device": perturb_label(
                rng.choice(["mobile", "desktop", "télé", "smart tv", ""])
            ),
            "channel": perturb_label(rng.choice([*channels, "direct"])),
            "campaign_id": maybe_null(f"C{rng.randrange(15)}"),
        }
        for _ in range(3000)
    ]
    orders = [
        {
            "order_id": random_skewed_id("O", 600),
            "session_id": maybe_null(random_skewed_id("S", 1500)),
            "user_id": maybe_null(random_skewed_id("U", 130)),
            "order_ts": random_timestamp(),
            "gross_amount": random_amount(900),
            "discount_amount": random_amount(90),
            "net_amount": random_amount(800),
        }
        for _ in range(1200)
    ]
    items = [
        {
            "order_id": random_skewed_id("O", 620),
            "product_id": maybe_null(f"P{rng.randrange(22)}"),
            "quantity": maybe_null(rng.randrange(-1, 4)),
            "unit_price": random_amount(200),
        }
        for _ in range(1500)
    ]
    spend = [
        make_spend_row(start_date + timedelta(offset), campaign)
        for offset in range(num_days)
        for campaign in range(14)
        if not 35 <= offset < 45 and rng.random() < 0.9
    ]
    restatements = [
        {
            **make_spend_row(
                start_date + timedelta(rng.randrange(30, 40)), rng.randrange(6)
            ),
            "change_no": i,
            "is_void": maybe_null(rng.random() < 0.3, 0.2),
            "loaded_on": random_date(),
        }
        for i in range(150)
    ]
    return {
        "web_sessions": add_load_metadata(sessions + sessions[:40]),
        "shop_orders": add_load_metadata(orders + orders[:20]),
        "order_items": items + items[:50],
        "ad_spend": spend + rng.sample(spend, 60),
        "spend_restatements": restatements + restatements[:15],
        "products": [
            {
                "product_id": f"P{i}",
                "cost": random_amount(90),
                "category": maybe_null(
                    rng.choice(["Books", "books", "Toys, Games", "Décor"])
                ),
            }
            for i in range(20)
        ],
        "shop_users": [
            {
                "user_id": user_id,
                "signup_date": maybe_null(random_date()),
                "city_tier": maybe_null(rng.choice(["1", "2", "3", "3", "unknown"])),
                "segment": maybe_null(rng.choice(["Premium", "premium", "Value"])),
                "preferred_device": maybe_null("mobile"),
            }
            for user_id in ["Unknown", *(f"U{i:010d}" for i in range(110))]
        ],
        "campaigns": [
            {
                "campaign_id": f"C{i}",
                "channel": perturb_label(rng.choice(channels)),
                "campaign_name": maybe_null(f'Sale, "no. {i}"'),
                "campaign_type": maybe_null("brand"),
            }
            for i in range(2, 18)
        ],
    }
