"""Clean and messy test datasets. All names, addresses, phone numbers and typos are synthetic."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from storemart.sources.schemas import PRIMARY_KEYS, TAB_COLUMNS

ZONE_HEADER_ROWS = [
    ["", "Delivery areas"],
    [],
    ["Zone_ID", "Zone Name", " County", "Dispatch Hub", "Active?", "Notes"],
]
ROSTER_HEADER_ROWS = [["Date", "driver_name", "Phone #", "Zone", "STATUS "]]
VEHICLE_HEADER_ROWS = [
    ["Vehicle_Reg", "Description", "Last Service", "Cost", "Remarks", "remarks"]
]


def grid_to_tab_rows(tab: str, grid: Sequence[Sequence[str | None]]) -> list[dict]:
    """Convert a ragged grid of cells to the rows of an exported spreadsheet tab."""
    return [
        {
            "row_no": row_no,
            **dict(zip(TAB_COLUMNS[tab], cells, strict=False)),
            "extra_cells": list(cells[5:]),
        }
        for row_no, cells in enumerate(grid)
    ]


def make_clean_shop() -> dict[str, list[dict]]:
    """Return two days of source data that pass every data quality check."""
    days = {1: "2026-09-29", 2: "2026-09-30"}
    return {
        "raw_suppliers": [
            {"supplier_id": "S1", "supplier_name": "Acme, Ltd", "lead_time_days": 3}
        ],
        "raw_products": [
            {
                "product_id": "P1",
                "category": "Dairy",
                "unit_cost": "6.00",
                "unit_price": "10.00",
                "supplier_id": "S1",
            }
        ],
        "raw_customers": [
            {
                "customer_id": "C1",
                "first_name": "Amani",
                "email": "amani@mail.test",
                "phone": "0700000001",
                "segment": "new",
            }
        ],
        "raw_orders": [
            {
                "order_id": f"O{n}",
                "customer_id": "C1",
                "order_date": day,
                "order_timestamp": f"{day}T08:00",
                "order_status": "delivered",
                "warehouse_id": "W1",
                "gross_amount": "20.00",
                "discount_amount": "0.00",
                "net_revenue": "20.00",
            }
            for n, day in days.items()
        ],
        "raw_order_items": [
            {
                "order_item_id": f"L{n}",
                "order_id": f"O{n}",
                "product_id": "P1",
                "quantity": 2,
                "unit_cost": "6.00",
                "line_total": "20.00",
            }
            for n in days
        ],
        "raw_payments": [
            {
                "payment_id": f"Y{n}",
                "order_id": f"O{n}",
                "amount": "20.00",
                "status": "paid",
            }
            for n in days
        ],
        "raw_deliveries": [
            {
                "delivery_id": f"D{n}",
                "order_id": f"O{n}",
                "dispatch_at": f"{day}T09:00",
                "delivered_at": f"{day}T09:40",
                "promised_at": f"{day}T10:00",
                "delivery_status": "delivered",
                "zone_id": "ZN001",
            }
            for n, day in days.items()
        ],
        "raw_inventory_snapshots": [
            {
                "snapshot_date": day,
                "product_id": "P1",
                "warehouse_id": "W1",
                "qty_on_hand": n,
                "qty_available": n,
            }
            for n, day in days.items()
        ],
        "raw_supplier_orders": [
            {
                "supplier_order_id": "B1",
                "supplier_id": "S1",
                "product_id": "P1",
                "ordered_qty": 10,
                "received_qty": 9,
            }
        ],
        "ops_zone_master": grid_to_tab_rows(
            "ops_zone_master",
            [*ZONE_HEADER_ROWS, ["Z001", "hill view", "NBO", "North", "Y"]],
        ),
        "ops_driver_roster": grid_to_tab_rows(
            "ops_driver_roster",
            [
                *ROSTER_HEADER_ROWS,
                ["2026-09-29", "Baraka Otie", "0700 000 002", "Hill View", "Active"],
            ],
        ),
        "ops_vehicle_log": grid_to_tab_rows(
            "ops_vehicle_log",
            [*VEHICLE_HEADER_ROWS, ["QAA 001A", "white Hiace", "01-09-26", "15K"]],
        ),
    }


def make_messy_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Generate source data from small value pools to cover combinations of nulls, ties, duplicates and boundary dates.

    Each feed is skewed: one hot key accounts for about a third of its rows.
    """
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i:03d}" if i != 2 else "" for i in range(count)]

    def add_skew(values: list) -> list:
        return values + values[:1] * (len(values) // 2)

    def sample_row(
        pools: dict[str, Sequence], non_nullable: Sequence[str] = ()
    ) -> dict:
        return {
            name: (
                None
                if name not in non_nullable and rng.random() < 0.06
                else rng.choice(pool)
            )
            for name, pool in pools.items()
        }

    def make_master_rows(
        key_column: str, keys: list[str], **pools: Sequence
    ) -> list[dict]:
        return [{key_column: key} | sample_row(pools) for key in keys]

    def make_feed_rows(table: str, count: int, **pools: Sequence) -> list[dict]:
        non_nullable = [
            "loaded_at",
            *(
                []
                if table in ("raw_orders", "raw_inventory_snapshots")
                else PRIMARY_KEYS[table]
            ),
        ]
        row_versions: dict[tuple, dict] = {}
        rows = [
            sample_row(pools | {"loaded_at": load_times}, non_nullable)
            for _ in range(count)
        ]
        return [
            row_versions.setdefault(
                tuple(row[name] for name in (*PRIMARY_KEYS[table], "loaded_at")), row
            )
            for row in rows
        ]

    def make_tab_rows(
        tab: str, header_rows: list, count: int, *pools: Sequence
    ) -> list[dict]:
        grid = [
            list(sample_row(dict(enumerate(pools))).values())[
                : rng.choice([3, 5, 5, 5, 6, 7])
            ]
            for _ in range(count)
        ]
        return grid_to_tab_rows(
            tab, [*header_rows, *grid, header_rows[-1], ["", " ", "\xa0"], *grid[:3]]
        )

    boundary_days = [
        "03-08",
        "03-31",
        "04-04",
        "07-02",
        "07-03",
        "08-31",
        "09-01",
        "09-02",
        "09-03",
        "09-16",
        "09-17",
    ]
    days = [
        date.fromisoformat(f"2026-{day}")
        for day in [*boundary_days, "09-23", "09-24", "09-30", "10-01", "10-02"]
    ]
    days += [date(1, 2, 1), date(1969, 12, 31), date(9999, 12, 31)]
    # 02:30 on 8 March does not exist in the session time zone (DST gap).
    offsets = [
        timedelta(seconds=seconds)
        for seconds in (0, 30, 899.5, 900, 3600, 3600.5, 9000, 12600, 86399)
    ]
    timestamps = [
        datetime.combine(day, datetime.min.time()) + offset
        for day in days
        for offset in offsets
    ]
    first_day_timestamps = timestamps[: len(offsets)]
    load_time_strings = "05-01T00:00 07-31T23:59:59 08-01T00:00 08-20T10:05 09-01T00:00 09-15T00:00 09-30T21:00".split()
    load_times = [
        datetime.fromisoformat(f"2026-{value}") for value in load_time_strings
    ]
    amounts = [
        "0.00",
        "10.00",
        "10.01",
        "10.02",
        "20.00",
        "-15.50",
        "99999999999999.99",
    ]
    quantities = [-1, 0, 0, 1, 2, 7, 40]
    supplier_ids = make_ids("S", 6)
    product_ids = make_ids("P", 16)
    customer_ids = make_ids("C", 40)
    order_ids = make_ids("O", 90)
    warehouse_ids = ["W1", "W1", "W2", "w1 "]
    zone_ids = ["ZN001", "ZN001", "Z002", "zn001", "ZN003", "AZN1", "ZN999"]
    strings = [
        "Plain",
        "plain",
        "",
        " padded ",
        'says "hi", twice',
        "back\\slash",
        "two\nlines",
        "Crème 🌿",
        "x" * 5000,
    ]
    zone_names = [
        *["hill view", "HILL VIEW\t", "south-b", "king's park"],
        *["Sũfélé", "Sufele", "Hil Veiw", "ab", "", " a/b"],
    ]
    date_strings = [
        *[
            "2026-09-01",
            " 2026-09-01 08:00",
            "01/09/2026",
            "1/9/2026",
            "31/02/2026",
            "2026-13-01",
            "0000-01-01",
        ],
        *[
            "Sep 1",
            "SEPTEMBER 02",
            "Sept 1",
            "feb 29",
            "May  3",
            "01-09-26",
            "01-02-69",
            "tbc",
            "",
            "02/09/2026\n",
        ],
    ]
    phones = [
        *[
            "0700 000 001",
            "+254700000001",
            "700000002",
            "\xa0+254 (100) 000-003",
            "+2540700000001",
            "800000004",
        ],
        *["254700000005", "0700000006", "07000", "no phone", ""],
    ]
    return {
        "raw_suppliers": make_master_rows(
            "supplier_id",
            supplier_ids[:-1],
            supplier_name=strings,
            lead_time_days=[1, 3, 14],
        ),
        "raw_products": make_master_rows(
            "product_id",
            product_ids[:-2],
            product_name=strings,
            category=["Dairy", "Dairy", "dairy", "", None],
            unit_cost=amounts,
            unit_price=amounts,
            supplier_id=supplier_ids,
            perishable_flag=[True, False],
        ),
        "raw_customers": make_master_rows(
            "customer_id",
            customer_ids[:-3],
            first_name=[*strings, "J", "J***"],
            last_name=strings,
            email=[
                "none@mail.test",
                " NONE@mail.test\t",
                "not given",
                "",
                *[f"{n}@mail.test" for n in range(40)],
            ],
            phone=[*phones, *[f"07110000{n:02d}" for n in range(30)]],
            signup_date=[*days, date(2024, 9, 30), date(2024, 10, 1)],
            acquisition_channel=["organic", "referral", None],
            segment=["vip", "VIP", "new", None],
        ),
        "raw_orders": make_feed_rows(
            "raw_orders",
            240,
            order_id=add_skew(order_ids[:-5]),
            customer_id=add_skew(customer_ids),
            order_date=days,
            order_timestamp=first_day_timestamps,
            order_status=[*["delivered"] * 6, "returned", "Delivered", "delivered "],
            channel=["express", "scheduled"],
            delivery_zone_id=zone_ids,
            warehouse_id=warehouse_ids,
            gross_amount=amounts,
            discount_amount=amounts,
            delivery_fee=amounts,
            net_revenue=amounts,
        ),
        "raw_order_items": make_feed_rows(
            "raw_order_items",
            1200,
            order_item_id=add_skew(make_ids("L", 700)),
            order_id=[*order_ids, *order_ids[1:2] * 40],
            product_id=add_skew(product_ids),
            quantity=quantities,
            unit_price=amounts,
            unit_cost=amounts,
            line_total=amounts,
        ),
        "raw_payments": make_feed_rows(
            "raw_payments",
            300,
            payment_id=add_skew(make_ids("Y", 150)),
            order_id=order_ids,
            amount=amounts,
            status=["paid", "paid", "paid", "pending", "Paid"],
            paid_at=first_day_timestamps,
        ),
        "raw_deliveries": make_feed_rows(
            "raw_deliveries",
            400,
            delivery_id=add_skew(make_ids("D", 200)),
            order_id=order_ids,
            dispatch_at=timestamps,
            delivered_at=timestamps,
            promised_at=[*timestamps, *timestamps[-1:] * 600],
            delivery_status=[
                "delivered",
                "delivered",
                "delivered_late",
                "failed",
                "in_transit",
                "DELIVERED",
            ],
            driver_id=make_ids("V", 4),
            zone_id=zone_ids,
        ),
        "raw_inventory_snapshots": make_feed_rows(
            "raw_inventory_snapshots",
            500,
            snapshot_date=days,
            product_id=[*product_ids[:4], *product_ids[:1] * 5, product_ids[-1]],
            warehouse_id=warehouse_ids,
            qty_on_hand=quantities,
            qty_reserved=quantities,
            qty_available=quantities,
        ),
        "raw_supplier_orders": make_feed_rows(
            "raw_supplier_orders",
            120,
            supplier_order_id=add_skew(make_ids("B", 60)),
            supplier_id=add_skew(supplier_ids[1:]),
            product_id=product_ids,
            ordered_qty=quantities,
            received_qty=quantities,
            ordered_at=timestamps,
            received_at=timestamps,
        ),
        "ops_zone_master": make_tab_rows(
            "ops_zone_master",
            ZONE_HEADER_ROWS,
            24,
            ["Z001", " Z001", "z001", "Z002", "Z003\xa0", "Z004", "", "zone id"],
            zone_names,
            ["NBO", "nairobi ", "kia", "KBU", "tosi-marefu", ""],
            ["North", " south ", ""],
            ["y", "Yes ", "TRUE", "1", "N", "maybe", "", "\t"],
            strings,
        ),
        "ops_driver_roster": make_tab_rows(
            "ops_driver_roster",
            ROSTER_HEADER_ROWS,
            150,
            date_strings,
            [
                *["Relief Driver"] * 8,
                "BÖRÉ Japu",
                " böré japu",
                "Böré  Japu",
                "",
                *make_ids("Name ", 12),
            ],
            [*phones, *["none"] * 60],
            [*zone_names, "hill vie", "soth-b", "b", "nowhere"],
            ["Active", "active", " ACTIVE", "On Leave", "sick", "", "Training"],
            strings,
        ),
        "ops_vehicle_log": make_tab_rows(
            "ops_vehicle_log",
            VEHICLE_HEADER_ROWS,
            120,
            [
                "QAA 001A",
                "qaa-001 a",
                "QBB002B",
                "QÉC 3",
                "--",
                "",
                "vehicle reg",
                *make_ids("QD", 9),
            ],
            [
                "old canter, replaces HIACE",
                "NPR truck",
                "nv200",
                " Probox",
                "carry",
                "bike",
                "",
            ],
            date_strings,
            [
                *["KES 15,000", "15K", "1.5k ", "-200", "Ksh. 15,000", "1.2.3", "n/a"],
                *[".", "7.", "0.005", "1.0000049K", "9" * 17, ""],
            ],
            strings,
            strings,
        ),
    }
