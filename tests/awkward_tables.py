"""Small edge-case tables in which nearly every row is a tie, a null, a duplicate or a boundary case.

All data is synthetic, including the deliberately corrupted values and files. Values are sampled from short lists to
force collisions on every key.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from forecourt.schemas import VERSION_COLUMNS

NAMES = [
    None,
    "",
    "  ",
    "-",
    "PT",
    "PT ",
    " pt Maju",
    "PT.Maju",
    "PT\tMaju",
    "Ana Sari",
    "ana  sari",
    " AnaSari ",
    "Ána Sari",
    "Ana Sarii",
    "Ani Suri",
    "\tAna Sari",
    "Budi",
    "Bud",
    "B",
    "Жук 🏠",
    "жук",
    "Citra Dewi Lestari",
    "Citra Dwi Lestary",
]
BIRTH_DATES = [
    None,
    "",
    " ",
    "?",
    "1900-01-01",
    "1900-1-1",
    "1900/01/01",
    "1/1/1900",
    "0000-00-00",
    "0000-01-01",
    "1990-02-30",
    "90-02-03",
    "1990-02-03 00:00:00",
    "1990-02-03\n",
    "\t1990-02-03",
    "1990-2/3",
    "١٩٩٠-02-03",
    "1850-05-05",
    "2030-01-01",
    "1992-02-29",
    "29/2/1964",
    "13/01/1979",
    "5/5/1993",
    *["1990-02-03", " 1990/2/3 ", "03/02/1990"] * 6,
]
VINS = [
    None,
    "",
    "0",
    "tanpa-nomor",
    "VÉ1",
    "ve1",
    "VE1",
    "Ve\u03011",
    "VE1 ",
    *(f"V{number}" for number in range(25)),
]
MODELS = [
    None,
    "",
    "ARÉNA",
    "arena",
    "Arena",
    "ARENA ",
    "BORA",
    "bora",
    "Cirro",
    "ZETA",
]
PRICES = [
    None,
    "",
    " ",
    "0",
    "-0",
    "-",
    "-5.000",
    "- 5",
    "+120.000.000",
    "\t130.000.000",
    "Rp 5.000",
    "rp 5.000",
    "1500.50",
    "1.500,50",
    "1.500.5",
    ".5",
    "99.999.999",
    "100.000.000",
    "100000000",
    "249.999.999",
    "250.000.000",
    "400.000.000",
    "400.000.001",
    "9.223.372.036.854.775.807",
    "9223372036854775808",
    "000000000000000000000000000007",
    "5\n",
    *(f"{millions}.000.000" for millions in range(200, 230)),
]
SERVICE_TYPES = [None, "", " ", "RTN", "rtn", " RTN ", "RTN\t", "FIX", "fix"]
ADDRESSES = [
    "",
    "-",
    "ab",
    "abc",
    "A-B-C",
    "abab",
    "baba",
    "Jl. Mawar Indah No. 12",
    "JL MAWAR INDAH NO 12",
    "Jl Mawar Indah 12",
    "Jl. Mawar Indah No. 121",
    'Gang "Dua", 7',
    "Blok\nB\\3",
    "北门 🏠",
    *(f"Lorong Kenari {n}" for n in range(1, 30)),
]
CITIES = ["", "-", "Arut", "Arut", "ARUT", "A rut", "Öta"]
PROVINCES = ["", "-", "Hulu", "Hilir", "hilir"]

FEED_IDS = [
    "",
    "NULL",
    "x",
    "7.0",
    "007",
    "0.7e1",
    "70e-1",
    "+7",
    "-7",
    " 7\t",
    "7.",
    "-0.0",
    "0e99",
    "1e19",
    "1e",
    ".",
    "7 7",
    "٧",
    "9007199254740993",
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "7." + "0" * 45,
]
FEED_TIMES = [
    "",
    "junk",
    "2024-03-10",
    "2024/03/10 02:30:00",
    " 2024-03-10T02:30:00.0004 ",
    "2024-03-10 02:30:00.0005",
    "2024-11-03 01:30:00.123",
    "2024-12-31 23:59:59.9995",
    "2024-02-30",
    "2024-03-10 24:00:00",
    "2024-03-10 02:30:60",
    "2024-03-10 02:30",
    "2024-3-1",
    "2024-03/10",
    "2024-03-10 02:30:00.1234567",
    "2024-03-10T02:30:00Z",
    "0000-01-01",
]
FEED_TEXTS = [
    "NA",
    " NA",
    "#N/A N/A",
    "\u3000kab.o'ru 2ka\x1f",
    "KAB.O'RU 2KA",
    "\xa0öta\n",
    "a\r\nb",
    '"',
    "é" * 100,
]

DAYS = [
    None,
    date(2026, 1, 1),
    date(2025, 7, 4),
    date(2025, 7, 5),
    date(2022, 2, 28),
    date(2022, 3, 1),
    date(2019, 6, 1),
    *(
        date(2023, 12, 20) + timedelta(days)
        for days in (0, 1, 14, 15, 29, 30, 31, 45, 71, 364, 365, 366, 400)
    ),
]
TIMES = [
    datetime(2022, 3, 1),
    datetime(2023, 12, 20),
    datetime(2023, 12, 20, 23, 59, 59, 999000),
    datetime(2024, 1, 19, 8),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
    datetime(2090, 1, 1),
]
ARRIVAL_TIMES = [datetime(2025, 12, day) for day in (1, 11, 15, 16, 21, 31)] + [
    datetime(2026, 1, 1)
]

SINGLE_ROW_TABLES = {
    "customers_raw": [(1, "Budi", "1990-02-03", TIMES[0])],
    "customers_load": [(1, None, None, None, None)],
    "sales_raw": [("V1", 1, "BORA", date(2023, 5, 2), "200.000.000", TIMES[0])],
    "after_sales_raw": [("WO1", "V1", 1, "BORA", date(2024, 5, 2), "RTN", TIMES[0])],
    "customer_addresses_raw": [
        (1, 1, "Jl Mawar 1", "Arut", "Hulu", TIMES[0], "first.csv", TIMES[0])
    ],
    "customer_addresses": [(2, 1, None, None, None, None, None)],
    "address_files": [("customer_addresses_1.csv", ARRIVAL_TIMES[0], "")],
}


def generate_tables(seed):
    """Generate the dealer's tables as lists of row tuples, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_customer_id():
        return pick([7, rng.randrange(-2, 70), rng.randrange(-2, 70)])

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def random_address():
        return pick(ADDRESSES), pick(CITIES), pick(PROVINCES)

    def random_person():
        return pick(NAMES), pick(BIRTH_DATES), maybe_null(pick(TIMES))

    def random_vehicle():
        owner_id = rng.randrange(100, 130)
        return pick(
            [
                (pick(VINS), maybe_null(random_customer_id())),
                (pick(VINS[4:8]), 7),
                (f"W{owner_id + pick([0, 0, 0, 1])}", owner_id),
            ]
        )

    def random_ticket():
        number = rng.randrange(500)
        return pick(
            [
                None,
                "",
                f"WÖ{number}",
                f"wo{number}",
                f"WO{number} ",
                *[f"WO{number}"] * 10,
            ]
        )

    def vary_case(text):
        return text and pick([text, text.lower(), text.upper()])

    sales = [
        (
            *random_vehicle(),
            pick(MODELS),
            pick(DAYS),
            pick(PRICES),
            maybe_null(pick(TIMES)),
        )
        for _ in range(250)
    ]
    for vin, customer_id, model, day, price, _ in rng.choices(sales, k=200):
        sales.append(
            (
                vary_case(vin),
                customer_id,
                vary_case(model),
                day,
                pick([price, price, pick(PRICES)]),
                maybe_null(pick(TIMES)),
            )
        )
    tickets = [
        (
            random_ticket(),
            *random_vehicle(),
            pick(MODELS),
            pick(DAYS),
            pick(SERVICE_TYPES),
            maybe_null(pick(TIMES[:4])),
        )
        for _ in range(900)
    ]
    history = [
        (
            pick([7, rng.randrange(60)]),
            random_customer_id(),
            *random_address(),
            pick(TIMES),
            _file_name(pick(range(4))),
            pick(TIMES),
        )
        for _ in range(300)
    ]
    for row in rng.choices(history, k=200):
        history.append(
            (
                *row[:4],
                pick([row[4], pick(PROVINCES)]),
                pick([row[5], pick(TIMES)]),
                row[6],
                pick(TIMES),
            )
        )
    return {
        "customers_raw": [(i, *random_person()) for i in range(-1, 60)],
        "customers_load": [
            (2 * i, maybe_null(rng.randrange(50, 66)), *random_person())
            for i in range(30)
        ],
        "sales_raw": sales + sales[:20],
        "after_sales_raw": tickets + tickets[:40],
        "customer_addresses_raw": history + history[:30],
        "customer_addresses": [
            (
                i,
                random_customer_id(),
                *map(maybe_null, random_address()),
                maybe_null(pick(TIMES)),
                maybe_null(pick(TIMES)),
            )
            for i in range(20, 150)
        ],
        "address_files": _generate_files(rng, random_customer_id),
    }


def _file_name(suffix):
    return f"customer_addresses_{suffix}.csv"


def _generate_files(rng, random_customer_id):
    pick = rng.choice
    header = ",".join(VERSION_COLUMNS)
    valid_row = "1,2,a,b,c,2024-03-10"

    def generate_messy_csv():
        columns = rng.sample([*VERSION_COLUMNS, "note"], 7) + pick([[], ["city"]])
        buffer = io.StringIO(newline="")
        buffer.write(pick(["", "\ufeff", "\n  \r\n"]))
        writer = csv.writer(
            buffer,
            lineterminator=pick(["\n", "\r\n"]),
            quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(columns)
        for _ in range(40):
            values = {
                "id": pick([pick(FEED_IDS), rng.randrange(80)]),
                "customer_id": pick(
                    [pick(FEED_IDS), random_customer_id(), random_customer_id()]
                ),
                "created_at": pick([pick(FEED_TIMES), pick(TIMES)]),
            }
            record = [
                values.get(name, pick(FEED_TEXTS + ADDRESSES[:14])) for name in columns
            ]
            writer.writerows([record[: pick([1, 5, 8, 8, 8, 8])]] * pick([1, 1, 2]))
            buffer.write(pick(["", "", "", "\n", "   \n"]))
        return pick([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])

    contents = [
        "",
        "\ufeff",
        " \n\r\n",
        header,
        f"{header}\nx,y,a,b,c,junk\n",
        f'{header}\n""\n,,,\n\t\n',
        f"{header.replace('city', 'City')}\n{valid_row},surplus\n",
        "id\n1\n",
        f"{header}\n{valid_row}\n{valid_row},\n",
        f"{header}\n{valid_row}\n7.5,x,a,b,c,junk\n",
        f"{header}\n1,1.{'0' * 40}1,{'a' * 256},b,c,2024-03-10\n",
        f"{header}\n{valid_row}\n3,2,a,{'b' * 101},c,2024-03-10\n",
        f"{header}\nx,2,{'a' * 256},b,c,2024-03-10\n{valid_row}\n",
        f"{header}\n90,2, {'🏠' * 255} ,b,c,2024-03-10\n",
        f"{header}\n{valid_row} 01:00:00.0001\n{valid_row} 01:00:00.0002\n",
        *(generate_messy_csv() for _ in range(10)),
    ]
    files = [(_file_name(i), content) for i, content in enumerate(contents)]
    files += [
        (name, contents[-1])
        for name in (
            _file_name("1 (2)+%41#[x]"),
            "customer_addresses_9.CSV",
            "other.csv",
        )
    ]
    files += [
        ("customer-addresses-1.csv", contents[-1]),
        (_file_name(""), contents[-2]),
    ]
    return [(name, pick(ARRIVAL_TIMES), content) for name, content in files]
