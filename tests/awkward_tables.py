"""Small input tables covering edge cases: ties, boundary values, near matches and malformed text.

All data is synthetic, including the names, card numbers, passwords and mojibake.
"""

import json
import math
from datetime import datetime
from decimal import Decimal

from tallyloom.sources.schemas import CARD_TRANSACTIONS
from tests.support import make_file_lines


def payment(
    transaction_id,
    company_id="c1",
    user_id=1,
    paid_at="2024-03-13 10:00:00",
    amount="10.00",
    **others,
):
    return {
        "transaction_id": transaction_id,
        "company_id": company_id,
        "user_id": user_id,
        "card_id": "k1",
        "paid_at": paid_at and datetime.fromisoformat(paid_at),
        "amount": amount and Decimal(amount),
        "declined": False,
        "product_ids": "1",
        **others,
    }


def make_form(row_id, national_id=None, **overrides):
    return {
        "row_id": row_id,
        "national_id": national_id or f"N{row_id}",
        "first_name": "Ona",
        "surnames": "Prova",
        "origin_country": "Nord",
        "city": "Alfa",
        "birth_day": 1,
        "birth_month": 1,
        "birth_year": 1990,
        "gender": "D",
        "monthly_salary": "2000",
        "job_group": "Grup A",
        "job_title": "Analista",
        **overrides,
    }


def make_application(
    application_id,
    vacancy_id,
    experience,
    language_level,
    spreadsheet_level,
    degree_level,
):
    return {
        "application_id": application_id,
        "vacancy_id": vacancy_id,
        "experience": experience,
        "language_level": language_level,
        "spreadsheet_level": spreadsheet_level,
        "degree_level": degree_level,
    }


def make_client(entry_id, client_id, **overrides):
    defaults = {
        "age": 30,
        "age_group": "26-40",
        "behaviour_code": 2,
        "insurance_code": 1,
    }
    return {"entry_id": entry_id, "client_id": client_id, **defaults, **overrides}


def make_api_call(
    call_id, method, endpoint, response=None, target=None, request=None, status=200
):
    def serialize_body(body):
        return body if body is None or isinstance(body, str) else json.dumps(body)

    return {
        "call_id": call_id,
        "called_at": datetime(2024, 1, 1),
        "http_method": method,
        "endpoint": endpoint,
        "call_target": target,
        "status_code": status,
        "request_body": serialize_body(request),
        "response_body": serialize_body(response),
    }


def make_payment_line(transaction_id, **overrides):
    values = {
        "transaction_id": transaction_id,
        "paid_at": "2024-02-29 23:59:59",
        "amount": "1.5",
        **overrides,
    }
    return ";".join(values.get(name, "") for name in CARD_TRANSACTIONS.names)


def make_user_line(user_id, name="Ona", address="1 Test Lane"):
    return f"{user_id},{name},Prova,,,,,,00420,{address},,,"


def make_catalog_entry(*resources):
    return {
        "result": {
            "resources": [
                dict(zip(("id", "format", "name"), resource)) for resource in resources
            ]
        }
    }


def make_api_page(*records):
    return {"result": {"records": list(records)}}


PAYMENTS = [
    *[payment("A7-C-copied", amount="350.01", product_ids="1, 2,1")] * 4,
    payment("a7xc-lower-bound", amount="350.00", product_ids=" 2 ,,n/a, 007,3,"),
    payment(
        "upper-bound", amount="400.00", product_ids="\t1,1\n,-1,1234567890123456789,١"
    ),
    payment(
        "last-second",
        paid_at="2024-03-13 23:59:59.999999",
        amount="399.99",
        card_id="k2",
    ),
    payment(
        "next-day",
        paid_at="2024-03-14 00:00:00",
        amount="375.00",
        card_id="k3",
        declined=None,
    ),
    payment(
        "clock-change",
        paid_at="2024-03-10 02:30:00",
        user_id=2,
        product_ids="999",
        lat=math.inf,
    ),
    payment(
        "half-cent-1",
        "c2",
        2,
        "2023-12-31 08:00:00",
        "0.02",
        declined=True,
        lat=math.nan,
        longitude=1.0,
    ),
    payment(
        "half-cent-2",
        "c2",
        2,
        "2023-12-31 08:00:00",
        "0.03",
        declined=True,
        lat=-0.0,
        longitude=1.0,
    ),
    payment(
        "refund-1",
        "c3",
        3,
        "2022-12-01 08:00:00",
        "-0.02",
        lat=0.0,
        product_ids="4,5,6",
    ),
    payment("refund-2", "c3", 3, None, "-0.03", lat=999.0, product_ids=""),
    payment("undated", "c4", 4, None, None, product_ids="2"),
    payment(
        "no-amount",
        "c5",
        None,
        "2021-05-05 05:05:05",
        None,
        card_id=None,
        product_ids="8",
    ),
    payment("huge", "C1", 99, amount="999999999.99", card_id="k9", product_ids=None),
    payment("no-user", None, 98, card_id="k9", channel=""),
    payment("no-card", card_id="K1"),
    payment("É-accent"),
    payment(""),
    {"transaction_id": "bare"},
    *(
        payment(
            f"regular-{n}", "c6", 5, f"2020-{n % 12 + 1:02d}-01 10:00:00", f"{n}.25"
        )
        for n in range(81)
    ),
    *(
        payment(f"almost-{n}", "c6", 6, "2020-01-02 11:00:00", "7.00")
        for n in range(80)
    ),
]

COMPANIES = [
    {
        "company_id": "c1",
        "company_name": "Quorvane Market Ltd",
        "country": "Germany",
        "phone": "1",
    },
    {"company_id": "c2", "company_name": "QUORVANE market LTD", "country": "gERMANY"},
    {"company_id": "c3", "company_name": "quorvane market ltd", "country": "Germany "},
    {
        "company_id": "c4",
        "company_name": "Quorvane Market Ltd\n",
        "country": "Germany\n",
    },
    {"company_id": "c5"},
    {"company_id": "c6", "country": "Åland"},
    {"company_id": "idle", "company_name": "Idle"},
]

CARDHOLDERS = [
    {
        "user_id": 1,
        "first_name": "Núria",
        "surname": ' "Q"; ',
        "city": "007",
        "address": "a\r\nb\nc\rd\\",
    },
    {"user_id": 2, "first_name": "", "surname": "ÿ", "city": "1e3", "address": "#1"},
    {"user_id": 3, "first_name": "Łucja"},
    {"user_id": 5, "surname": "Regular"},
    {"user_id": 6, "address": '""'},
]

CARDS = [
    {
        "card_id": "k1",
        "user_id": 1,
        "iban": "ZZ1",
        "pan": "0000",
        "expiring_date": " 02/29/00 ",
    },
    {"card_id": "k2", "user_id": 77, "iban": "ZZ1", "expiring_date": "12/31/69"},
    {"card_id": "k3", "user_id": 77, "expiring_date": "01/01/70"},
    *(
        {"card_id": f"bad{index}", "expiring_date": text}
        for index, text in enumerate(
            ["02/29/01", "1/2/30", "01/02/2030", "13/01/30", "01/02/30\n", "", None]
        )
    ),
]

PRODUCTS = [
    {
        "product_id": product_id,
        "product_name": "Same" if product_id > 1 else None,
        "price": price,
    }
    for product_id, price in enumerate(
        ["$1.5", " $ 12.50$ ", "3", "4,50", "$1.234", ".5", "$3.00", "0", "$9"], 1
    )
]

FORMS = [
    make_form(1, "SAME", first_name="NÃºria", annual_km=math.nan),
    make_form(2, "SAME", first_name="Núria", monthly_salary="1"),
    make_form(3, "SAME", first_name="Núria"),
    make_form(4, "SAME", first_name="Ã‰lise", city=None, birth_day=None, fuel_use=5.0),
    make_form(5, "SAME", first_name="Élise", city=None, birth_day=None, fuel_use=5.0),
    make_form(6, first_name="???"),
    make_form(7, surnames=None),
    {"row_id": 8},
    make_form(
        9,
        surnames="NÃƒÂºria",
        origin_country="Ã©Ł",
        city="BrÃ¼nvald",
        gender="Home",
        monthly_salary=" dos mil €",
    ),
    make_form(
        10,
        gender="F",
        job_title="Analyst",
        monthly_salary="1.800,50 â‚¬",
        birth_year=2008,
        birth_day=6,
    ),
    make_form(
        11,
        gender="M",
        job_title="Project lead",
        monthly_salary="1000",
        annual_km=100.0,
        city_temperature=0.0,
    ),
    make_form(
        12,
        job_title="Cap de Projecte",
        monthly_salary="+1,001euros",
        annual_km=100.25,
        has_car=False,
    ),
    make_form(
        13,
        job_title="Cap de projecte",
        monthly_salary="n/d",
        fuel_use=0.0,
        has_car=False,
        num_children=-1,
    ),
    make_form(
        14,
        job_title=None,
        monthly_salary="n/d ",
        birth_month=2,
        birth_day=30,
        city="Beta",
        gender="Mitjana",
    ),
    make_form(
        15,
        job_group=None,
        monthly_salary="Dos mil",
        birth_year=2262,
        city="Beta",
        city_temperature=-4.0,
    ),
    make_form(
        16,
        job_group="",
        monthly_salary="",
        birth_year=2030,
        city="alfa",
        origin_country="nord",
        gender="X",
    ),
    make_form(
        17,
        job_group="grup a",
        monthly_salary="-5",
        birth_year=1876,
        city="Gamma",
        origin_country="gender",
    ),
    make_form(
        18,
        job_group='../É="x"\n',
        monthly_salary="1" * 16,
        birth_year=1678,
        city="Peñarel",
        has_children=False,
    ),
    make_form(
        19,
        job_group="Grup B",
        monthly_salary="\t12\n",
        num_children=2,
        city="Delta",
        origin_country="nord",
    ),
    make_form(
        20,
        gender="Mitjana",
        origin_country="Mitjana",
        birth_year=1960,
        birth_month=11,
        no_children=True,
    ),
]

CITIES = [
    {
        "city": "Alfa",
        "country": "Nord",
        "cost_index": 50.0,
        "transport_score": math.nan,
        "climate": "fred",
    },
    {"city": "Beta", "cost_index": 80.0},
    {"city": "Brunvald", "cost_index": 1e-12},
    {"city": "Gamma", "cost_index": math.nan},
    {"city": "Delta"},
]

POLICIES = [
    {"policy_year": 2020, "policy_json": '[{"a": {"b": 1}}]'},
    {"policy_year": 2021, "policy_json": '{"a": {"b": 1}} trailing'},
    {"policy_year": 2022, "policy_json": '{"a": {"b": 1}, "c": {"d'},
    {
        "policy_year": 2023,
        "policy_json": '{"a": {"b": 1}, "a": {"c": 1, "c": 2e-2, "d": 1, "d": null}, ".": {"": 0}}',
    },
    {
        "policy_year": 2024,
        "policy_json": """{
            "note": "{\\"looks\\": 1}", "list": [1], "edition": 3,
            "base_increment_by_group": {"Grup A": 0.0000005, "Grup B": "0.02", "": -0.0000015, "x": {"y": 1}},
            "children_adjustment": {"no_children": 0},
            "age_adjustment": {"18-29": 0.01, "30-44": 0.02, "60+": 0.04},
            "cost_of_living_adjustment": {"low": -0.001, "medium": 0.003, "high": 0.013}
        }""",
    },
]

APPLICATIONS = [
    *(make_application(n, 1, n % 4 * 2, 3, 2, n % 2) for n in range(1, 14) if n != 3),
    make_application(3, 1, None, 9, 0, 0),
    make_application(20, None, 1, 1, 1, 1),
    make_application(21, None, 1, 1, 4, None),
    make_application(22, 2, 2**31 - 1, 3, 3, 3),
    make_application(23, 2, 4, 2, 2, 2),
    make_application(24, 2, 0, 0, 0, -1),
]

CLIENTS = [
    make_client(1, 10, access_code="xJm@Qn7?2A"),
    make_client(
        2, 10, behaviour_code=9, insurance_code=None, access_code="🙂🙂🙂🙂🙂aA1b"
    ),
    make_client(3, 12, behaviour_code=None, insurance_code=7, access_code="Àé٣ Àé٣ Àé"),
    make_client(4, 12, access_code="漢字漢字漢字漢字漢字"),
    make_client(5, 11, access_code=""),
    make_client(6, 13, age=None, age_group="26-40 ", access_code="abcdefghij"),
    make_client(
        7,
        14,
        age=-150,
        age_group="60+",
        behaviour_code=0,
        insurance_code=3,
        access_code="ABCDEFGHI\n",
    ),
    make_client(
        8, 15, age=2**31 - 1, age_group="41-60", behaviour_code=1, insurance_code=0
    ),
]

CALLS = [
    make_api_call(
        1,
        "PATCH",
        "posts",
        target="1",
        request={"title": "before the listing", "body": None},
    ),
    *[
        make_api_call(
            2,
            "GET",
            "posts",
            [
                {"id": 1, "title": "a", "body": " b\n"},
                7,
                None,
                {"id": "3"},
                {"id": 4.5},
                [1],
            ],
        )
    ]
    * 2,
    make_api_call(
        3,
        "GET",
        "posts",
        [
            {"id": 2, "userId": 5, "title": "old"},
            {"id": 2, "title": 'é"', "x": {}},
            {"id": 6},
        ],
    ),
    make_api_call(4, "GET", "posts", '[{"id": 9}, {"id": 1'),
    make_api_call(5, "GET", "posts", '[{"id": 9}]]'),
    make_api_call(6, "GET", "posts", {"id": 9}),
    make_api_call(7, "GET", "posts", "[{'id': 9}]"),
    make_api_call(8, "GET", "Posts", [{"id": 9}]),
    make_api_call(9, "GET", "posts", [{"id": 9}], status=None),
    make_api_call(10, "PATCH", "posts", target="20", request={"body": "too early"}),
    make_api_call(
        11, "POST", "posts", {"id": 20}, request={"title": "made"}, status=201
    ),
    make_api_call(12, "PATCH", "posts", "<html>", target="020", request={}),
    make_api_call(13, "DELETE", "posts", target="2", status=204),
    make_api_call(
        14, "PATCH", "posts", target="2", request={"title": "after the deletion"}
    ),
    make_api_call(15, "DELETE", "posts", target="6"),
    make_api_call(16, "POST", "posts", {"id": 6}, request={"userId": 3}),
    make_api_call(17, "POST", "posts", {"id": "21"}, request={}),
    make_api_call(18, "POST", "posts", {"id": 22}, request='{"title": "cut'),
    make_api_call(19, "DELETE", "posts", target="+1"),
    make_api_call(20, "DELETE", "posts", target="1", status=300),
    make_api_call(21, "GET", "posts", ' \n[{"id": 2}] '),
    make_api_call(
        22,
        "GET",
        "users",
        [
            {"id": 1, "name": "Ona", "address": {"city": "Alfa"}},
            {"id": 2, "address": None},
        ],
    ),
    make_api_call(23, "GET", "todos", [{"id": 1, "completed": True, "gap": None}, {}]),
    make_api_call(24, "GET", "todos", "42"),
    make_api_call(25, "GET", "todos", ""),
    make_api_call(
        26,
        "GET",
        "posts",
        [
            '{"id": 30}',
            ' \n{"id": 31}',
            [{"id": 32}],
            {"id": 33, "title": '{,"{🙂', "éra": "7"},
        ],
    ),
    make_api_call(27, "GET", "posts", '[{"id": 34, "title": "bad \\x escape"}]'),
    make_api_call(28, "GET", "posts", '[{"id": 35, "title": "raw\nbreak"}]'),
    make_api_call(29, "GET", "posts", [{"userId": {"id": 1}, "title": "", "id": 36}]),
    *[
        make_api_call(
            30,
            "GET",
            "artist",
            {"count": 2, "artists": [None, {"name": "B", "area": {"name": "Z"}}, 5]},
            "b",
        )
    ]
    * 2,
    make_api_call(31, "GET", "artist", {"count": 0, "artists": []}, "none"),
    make_api_call(32, "GET", "artist", '{"count": 7, "artists": [{"name": "Cut"}'),
    make_api_call(
        33, "GET", "artist", {"count": 7, "artists": [{"name": "Refused"}]}, status=429
    ),
    make_api_call(34, "GET", "artist", {"artists": {"name": "No array"}}),
    make_api_call(
        35,
        "GET",
        "package_search",
        {"result": {"count": 9, "results": [{"title": "T"}, {}]}},
    ),
    make_api_call(
        36,
        "GET",
        "package_search",
        {"result": {"count": 2, "results": [{"title": "é"}, {"title": 5}]}},
        "bus",
    ),
    make_api_call(
        37,
        "GET",
        "package_search",
        '{"result": {"count": "3", "results": [{"title": "é"}, "x"]}}',
        "bus",
    ),
    make_api_call(
        38,
        "GET",
        "package_search",
        '{"result": {"count": 4, "results": [{"title": "cut"}',
        "bus",
    ),
    make_api_call(
        39, "GET", "package_search", {"result": {"count": 5}}, "Bus", status=500
    ),
    make_api_call(40, "GET", "package_show", make_catalog_entry(("r0", "CSV")), "d1"),
    make_api_call(
        41,
        "GET",
        "package_show",
        make_catalog_entry(("r1", "jSoN", " n "), ("r2", "PDF")),
        "d1",
    ),
    make_api_call(42, "GET", "package_show", '{"result": ', "d1"),
    make_api_call(43, "GET", "package_show", make_catalog_entry(("r1", "csv")), "d2"),
    make_api_call(
        44,
        "GET",
        "package_show",
        make_catalog_entry(("r3", "CSV "), ("r1", "CSV")),
        "d3",
    ),
    make_api_call(45, "GET", "package_show", make_catalog_entry((None, "CSV")), "d4"),
    make_api_call(46, "GET", "package_show", {}, "d5"),
    make_api_call(47, "GET", "package_show", make_catalog_entry(("r1", "CSV"))),
    make_api_call(
        50,
        "GET",
        "datastore_search",
        make_api_page({"_id": 1, "injured": 2}, {"_id": 2, "street": ' a,"b"\r\né\\ '}),
        "r1",
    ),
    make_api_call(
        51,
        "GET",
        "datastore_search",
        make_api_page(
            {"_id": 1, "street": "x"}, {"_id": 1, "street": ""}, {"_id": "5"}
        ),
        "r1",
    ),
    make_api_call(52, "GET", "datastore_search", make_api_page({"_id": 3}), "r3"),
]

SHEET_HEADER = (
    ",first name,city,city,birth day,has car,annual km,h,i,j,k,l,m,n,job tÃ­tle"
)

LINES = [
    *make_file_lines(
        "payments",
        "1.csv",
        make_payment_line("header"),
        make_payment_line("new", amount="bad"),
        make_payment_line(
            "new",
            product_ids='"1; ""2"""',
            channel=" web ",
            user_id="-7",
            lat="-.5",
            declined='"1"',
        ),
        make_payment_line("new"),
        make_payment_line("upper-bound", amount="", channel='5" screen', card_id='""'),
        "",
        make_payment_line(""),
        make_payment_line("long") + ";",
        make_payment_line("open", channel='"web'),
        make_payment_line("after-quote", channel='"web"x'),
        *(
            make_payment_line("time", paid_at=text)
            for text in ("2023-02-29 00:00:00", "2024-01-01", "2024-01-01 24:00:00")
        ),
        make_payment_line("year", paid_at="20240-01-01 00:00:00"),
        *(
            make_payment_line("money", amount=text)
            for text in ("1.234", "1e2", " 1", "1" * 17, ".")
        ),
        *(make_payment_line("number", lat=text) for text in ("NaN", "1d", "1e2")),
        make_payment_line("flag", declined="true"),
        make_payment_line("user", user_id="1.0"),
    ),
    *make_file_lines(
        "payments",
        "2.csv",
        "header",
        make_payment_line("new", amount="9"),
        make_payment_line("NEW"),
    ),
    *make_file_lines(
        "users_european",
        "0.csv",
        "header",
        make_user_line(1, "Europe"),
        make_user_line("002"),
        make_user_line("1" * 19),
    ),
    *make_file_lines(
        "users_american",
        "9.csv",
        make_user_line(5),
        make_user_line(1, "America", '"2, ""The"" Lane "'),
        make_user_line(1, "Again"),
        make_user_line("+3"),
        make_user_line(4, address='"open'),
        "6,short",
    ),
    *make_file_lines(
        "iban_fixes",
        "1.csv",
        "k1;first",
        "k2;ZZ2;extra",
        "k3; padded",
        "unknown;x",
        ";x",
    ),
    *make_file_lines("iban_fixes", "2.csv", "k1;last", "k1;"),
    *make_file_lines(
        "deletions",
        "1.txt",
        " a7-c-COPIED ",
        "HUGE",
        "huge",
        "",
        "  ",
        "é-accent",
        "\tbare",
        "upper",
    ),
    *make_file_lines(
        "sheets",
        "1.csv",
        "Title",
        '"open',
        "",
        SHEET_HEADER,
        *['1," Ona, ""O""",Alfa,Beta,-3,True,1e-05,,,,,,,,NÃºria'] * 2,
        "x,,,,2.0,true,?,,,,,,,,",
        "2,,,,99999999999,False, 1,,,,,,,,",
        "3,short",
    ),
    *make_file_lines("sheets", "2.csv", "Only", "a", "preamble"),
    *make_file_lines(
        "sheets", "3.csv", "", "", "", "anything,gender", "7,D", ",", "7,D,"
    ),
    *make_file_lines(
        "matches",
        "1.txt",
        "B\t0-0\tA",
        " \tC\t2-1\tC \t",
        "A \t01-3\tD\textra",
        "E\t1-1\t\tx",
        "",
        "A\t1-\tB",
        "A\t1 - 1\tB",
        "A\t1-1",
        "A\t1234567890-0\tB",
        *["F\t999999999-0\tG"] * 3,
    ),
    *make_file_lines("matches", "2.txt", "Z\t0-0\tA"),
    *make_file_lines("matches", "3.txt", "no match"),
    *make_file_lines(
        "triage",
        "1.txt",
        " A |\t+7 |TOS,tos,, Fiebre Alta\t,NÁUSEAS,dolor  pecho",
        "B|-1|",
        "|0|dificultad RESPIRAR",
        "C|1.5|tos",
        "D|1234567890|tos",
        "E|1|tos|extra",
        "F|1",
    ),
    *make_file_lines(
        "distances",
        "1.csv",
        "corner;Illa Brumera;C;B;;A;B;Sink",
        "A;1;5;5;1;0;2;",
        "B;1;1;0;1;?;;0",
        "C;1;;1234567;;20;007; 3;9",
        "A;;1",
        "Source;;;;;4",
        "Illa Corvena;1;1",
        ";1;1",
    ),
    *make_file_lines("distances", "2.csv", "", "A;1"),
    *make_file_lines("distances", "3.csv", "skipped", "A;1")[1:],
    *make_file_lines(
        "trips",
        "1.csv",
        *(
            f"e;distances/1.csv;{endpoints}"
            for endpoints in (
                "A;Sink",
                "A;A",
                "B;A",
                "Sink;Sink",
                "A;Source",
                "A;a",
                "X;X",
                "A",
            )
        ),
        ";distances/1.csv;Source;B",
        "e;distances/9.csv;A;B",
        "",
    ),
]

DIMENSION_LINES = [
    *make_file_lines(
        "companies",
        "1.csv",
        "id,header,,,,,,,",
        'C1,"open,,,,,,,',
        'C1,"Late, ""Ltd""",,"",5" disk, padded ,,,',
        "C1,Again,,,,,,,",
        "c1,Renamed,,,,,,,",
        ",No id,,,,,,,",
        'c9,"closed"early,,,,,,,',
        "c9,short",
        "",
    ),
    *make_file_lines("companies", "2.csv", "only a header"),
    *make_file_lines(
        "credit_cards",
        "1.csv",
        "header",
        *(
            f"k9,{user_id},ZZ9,0000,,,,,01/02/69,,"
            for user_id in ("+7", "1" * 19, "007", "8")
        ),
        "c1,,,,,,,,,,",
        "K1,,ZZ-late,,,,,,,,",
    ),
]

EDGE_CASE_TABLES = {
    "card_transactions": PAYMENTS,
    "companies": COMPANIES,
    "cardholders": CARDHOLDERS,
    "credit_cards": CARDS,
    "products": PRODUCTS,
    "staff_survey": FORMS,
    "city_context": CITIES,
    "salary_policies": POLICIES,
    "applications": APPLICATIONS,
    "client_profiles": CLIENTS,
    "api_calls": CALLS,
    "inbox_lines": LINES,
    "dimension_lines": DIMENSION_LINES,
}
