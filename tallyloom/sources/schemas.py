"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyloom.functions.numbers import MONEY

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CARD_TRANSACTIONS = build_schema(
    transaction_id=STRING,
    card_id=STRING,
    company_id=STRING,
    paid_at=TIMESTAMP_NTZ,
    amount=MONEY,
    declined=BOOLEAN,
    product_ids=STRING,
    user_id=BIGINT,
    lat=DOUBLE,
    longitude=DOUBLE,
    discount_amount=MONEY,
    tax_amount=MONEY,
    shipping_amount=MONEY,
    channel=STRING,
    campaign_id=STRING,
    device_type=STRING,
    is_international=BOOLEAN,
    decline_reason=STRING,
    distance_km=DOUBLE,
)
COMPANIES = build_schema(
    company_id=STRING,
    company_name=STRING,
    phone=STRING,
    email=STRING,
    country=STRING,
    website=STRING,
    merchant_category=STRING,
    merchant_price=STRING,
    merchant_price_position=STRING,
)
CARDHOLDERS = build_schema(
    user_id=BIGINT,
    first_name=STRING,
    surname=STRING,
    phone=STRING,
    email=STRING,
    birth_date=STRING,
    country=STRING,
    city=STRING,
    postal_code=STRING,
    address=STRING,
    signup_date=STRING,
    user_segment=STRING,
    income_band=STRING,
    user_region=STRING,
)
CREDIT_CARDS = build_schema(
    card_id=STRING,
    user_id=BIGINT,
    iban=STRING,
    pan=STRING,
    pin=STRING,
    cvv=STRING,
    track1=STRING,
    track2=STRING,
    expiring_date=STRING,
    card_type=STRING,
    card_renewal_flag=STRING,
)
PRODUCTS = build_schema(product_id=BIGINT, product_name=STRING, price=STRING)
STAFF_SURVEY = build_schema(
    row_id=BIGINT,
    first_name=STRING,
    surnames=STRING,
    national_id=STRING,
    origin_country=STRING,
    city=STRING,
    birth_day=INT,
    birth_month=INT,
    birth_year=INT,
    gender=STRING,
    monthly_salary=STRING,
    has_children=BOOLEAN,
    no_children=BOOLEAN,
    job_group=STRING,
    job_title=STRING,
    num_children=INT,
    has_car=BOOLEAN,
    annual_km=DOUBLE,
    fuel_use=DOUBLE,
    city_temperature=DOUBLE,
)
CITY_CONTEXT = build_schema(
    city=STRING,
    country=STRING,
    cost_index=DOUBLE,
    transport_score=DOUBLE,
    climate=STRING,
)
SALARY_POLICIES = build_schema(policy_year=INT, policy_json=STRING)
APPLICATIONS = build_schema(
    application_id=BIGINT,
    vacancy_id=BIGINT,
    full_name=STRING,
    phone=STRING,
    experience=INT,
    language_level=INT,
    spreadsheet_level=INT,
    degree_level=INT,
)
CLIENT_PROFILES = build_schema(
    entry_id=BIGINT,
    client_id=BIGINT,
    full_name=STRING,
    age=INT,
    age_group=STRING,
    behaviour_code=INT,
    insurance_code=INT,
    access_code=STRING,
)
API_CALLS = build_schema(
    call_id=BIGINT,
    called_at=TIMESTAMP_NTZ,
    http_method=STRING,
    endpoint=STRING,
    call_target=STRING,
    status_code=INT,
    request_body=STRING,
    response_body=STRING,
)
INBOX_LINES = build_schema(
    file_name=STRING, line_no=BIGINT, feed=STRING, line_text=STRING
)

INPUT_TABLES = {
    "card_transactions": CARD_TRANSACTIONS,
    "companies": COMPANIES,
    "cardholders": CARDHOLDERS,
    "credit_cards": CREDIT_CARDS,
    "products": PRODUCTS,
    "staff_survey": STAFF_SURVEY,
    "city_context": CITY_CONTEXT,
    "salary_policies": SALARY_POLICIES,
    "applications": APPLICATIONS,
    "client_profiles": CLIENT_PROFILES,
    "api_calls": API_CALLS,
    "inbox_lines": INBOX_LINES,
    "dimension_lines": INBOX_LINES,
}
