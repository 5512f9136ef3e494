"""Declared schemas, column lists and default rates of the procurement tables.

Every input table is read with one of these schemas, so a missing or
renamed column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 columns of the regulator's price sheet, in sheet order.
SHEET_COLUMNS = [
    "substance", "cnpj", "laboratory", "ggrem_code", "registration", "ean",
    "product", "presentation", "therapeutic_class", "product_type", "price_regime",
    "pf_untaxed", "pf_0", "pf_17", "pf_17_5", "pf_18", "pf_19", "pf_20", "pf_21", "pf_22",
    "pmc_untaxed", "pmc_0", "pmc_17", "pmc_17_5", "pmc_18", "pmc_19", "pmc_20", "pmc_21", "pmc_22",
    "hospital_only", "cap", "confaz_87", "icms_0", "label_stripe",
]

# The 15 price columns that are cleaned to numbers and averaged per row:
# eight factory prices and seven consumer prices. The untaxed prices and the
# 0% consumer price are deliberately left out.
PRICE_COLUMNS = [
    "pf_0", "pf_17", "pf_17_5", "pf_18", "pf_19", "pf_20", "pf_21", "pf_22",
    "pmc_17", "pmc_17_5", "pmc_18", "pmc_19", "pmc_20", "pmc_21", "pmc_22",
]

# Consumer price ceilings kept in the product catalog.
CONSUMER_PRICE_COLUMNS = ["pmc_17", "pmc_17_5", "pmc_18", "pmc_19", "pmc_20", "pmc_21", "pmc_22"]

# Sales tax (ICMS) rate applied to purchases, by region name.
REGIONAL_TAX_RATES = {
    "Sul": 0.175,
    "Nordeste": 0.18,
    "Sudeste": 0.22,
    "Norte": 0.21,
    "Centro-Oeste": 0.22,
}

# Annual regulated price adjustment, by order year.
ANNUAL_ADJUSTMENT_RATES = {2023: 0.10, 2024: 0.06}

# Order statuses in their canonical spelling.
CANONICAL_STATUSES = ["Aceito", "Pendente de Aceite", "Em Aprovação", "Cancelado"]
CANCELLED = "Cancelado"

# Activity-code prefix of health-care establishments (hospitals, clinics).
HOSPITAL_ACTIVITY_PREFIX = "86"

# The six registry columns both registry jobs read.
ESTABLISHMENT_TUPLE = ["cnpj", "razao_social", "cnae_2_primaria", "id_municipio", "cep", "numero"]

# Municipality columns after conforming: source name -> registry name.
MUNICIPALITY_RENAMES = [
    ("id_municipio", "id_municipio"),
    ("nome", "municipio"),
    ("nome_mesorregiao", "zona"),
    ("nome_regiao", "regiao"),
    ("sigla_uf", "sigla_uf"),
    ("nome_uf", "estado"),
    ("nome_microrregiao", "cidade"),
    ("nome_regiao_intermediaria", "nome_regiao_intermediaria"),
]
GEOGRAPHY_COLUMNS = [new for _, new in MUNICIPALITY_RENAMES if new != "id_municipio"]

ORDER_COLUMNS = ["seq", "order_no", "cnpj", "ean", "status", "quantity", "order_date", "strategy"]

PURCHASE_ORDERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_no", T.LongType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("ean", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

PRICE_SHEET = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_row", T.LongType()),
        T.StructField("sheet_date", T.DateType()),
    ]
    + [T.StructField(c, T.StringType()) for c in SHEET_COLUMNS]
)

ESTABLISHMENTS = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("cnae_2_primaria", T.StringType()),
    T.StructField("id_municipio", T.StringType()),
    T.StructField("cep", T.StringType()),
    T.StructField("numero", T.StringType()),
    T.StructField("logradouro", T.StringType()),
    T.StructField("bairro", T.StringType()),
])

MUNICIPALITIES = T.StructType([
    T.StructField("id_municipio", T.StringType()),
    T.StructField("id_municipio_6", T.StringType()),
    T.StructField("nome", T.StringType()),
    T.StructField("nome_mesorregiao", T.StringType()),
    T.StructField("nome_regiao", T.StringType()),
    T.StructField("sigla_uf", T.StringType()),
    T.StructField("nome_uf", T.StringType()),
    T.StructField("nome_microrregiao", T.StringType()),
    T.StructField("nome_regiao_intermediaria", T.StringType()),
    T.StructField("id_uf", T.StringType()),
    T.StructField("capital_uf", T.BooleanType()),
    T.StructField("ddd", T.StringType()),
])

TABLES = {
    "purchase_orders": PURCHASE_ORDERS,
    "price_sheet": PRICE_SHEET,
    "establishments": ESTABLISHMENTS,
    "municipalities": MUNICIPALITIES,
}
