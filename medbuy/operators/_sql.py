"""DuckDB SQL fragments used to state, independently of Spark, what the queries return.

They mirror the column rules of `medbuy.functions` in plain SQL and are used
only by the reference queries that tests compare with.
"""

from __future__ import annotations

from medbuy.schemas import PRICE_COLUMNS, REGIONAL_TAX_RATES


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def clean_price(c: str) -> str:
    t = strip(f"replace({c}, '*', '')")
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN CAST({t} AS DOUBLE) END)"
    )


def bad_price(c: str) -> str:
    t = strip(f"replace({c}, '*', '')")
    return f"({c} IS NOT NULL AND NOT regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))"


def row_mean(cols: list[str]) -> str:
    total = " + ".join(f"coalesce({c}, 0.0)" for c in cols)
    count = " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN 1 ELSE 0 END)" for c in cols)
    return f"(CASE WHEN ({count}) > 0 THEN ({total}) / ({count}) END)"


def mask(c: str) -> str:
    d = f"regexp_replace({c}, '[^0-9]', '', 'g')"
    padded = f"lpad({d}, greatest(14, length({d}))::INTEGER, '0')"
    return rf"regexp_replace({padded}, '^([0-9]{{2}})([0-9]{{3}})([0-9]{{3}})([0-9]{{4}})([0-9]*)$', '\1.\2.\3/\4-\5')"


def unpunct(c: str) -> str:
    return f"replace(replace(replace({c}, '.', ''), '/', ''), '-', '')"


def class_id(c: str) -> str:
    return f"split_part({c}, '-', 1)"


def class_name(c: str) -> str:
    return f"(CASE WHEN contains({c}, '-') THEN {strip(f'split_part({c}, chr(45), 2)')} END)"


def regional_rate(c: str) -> str:
    whens = " ".join(f"WHEN {c} = '{k}' THEN {float(v)!r}" for k, v in REGIONAL_TAX_RATES.items())
    return f"(CASE {whens} ELSE 0.0 END)::DOUBLE"


def annual_rate(date_col: str) -> str:
    return f"(CASE year({date_col}) WHEN 2023 THEN 0.10 WHEN 2024 THEN 0.06 END)::DOUBLE"


# The cleaned price list: every sheet row with numeric prices and its row mean.
_cleaned = ",\n    ".join(f"{clean_price(c)} AS {c}" for c in PRICE_COLUMNS)
PRICE_LIST_CTE = f"""price_list AS (
  SELECT src_file, src_row, sheet_date, substance, cnpj, laboratory, ggrem_code, registration, ean,
    product, presentation, {class_name('therapeutic_class')} AS therapeutic_class, product_type, price_regime,
    {unpunct('cnpj')} AS cnpj_digits, {class_id('therapeutic_class')} AS therapeutic_class_id,
    pf_untaxed, pmc_untaxed, pmc_0,
    {_cleaned},
    hospital_only, cap, confaz_87, icms_0, label_stripe
  FROM price_sheet
), price_list_mean AS (
  SELECT *, {row_mean(PRICE_COLUMNS)} AS avg_price FROM price_list
)"""

CATALOG_CTE = PRICE_LIST_CTE + """, catalog AS (
  SELECT * FROM price_list_mean WHERE pmc_17 IS NOT NULL
)"""

HOSPITALS_CTE = """hospital_tuples AS (
  SELECT DISTINCT cnpj, razao_social, cnae_2_primaria, id_municipio, cep, numero
  FROM establishments WHERE starts_with(cnae_2_primaria, '86')
), hospitals AS (
  SELECT h.*, m.nome AS municipio, m.nome_mesorregiao AS zona, m.nome_regiao AS regiao, m.sigla_uf,
    m.nome_uf AS estado, m.nome_microrregiao AS cidade, m.nome_regiao_intermediaria
  FROM hospital_tuples h LEFT JOIN municipalities m ON h.id_municipio = m.id_municipio
)"""

LINES_CTE = """lines AS (SELECT DISTINCT * FROM purchase_orders)"""

PRICED_CTE = f"""{CATALOG_CTE}, {HOSPITALS_CTE}, {LINES_CTE},
renumbered AS (
  SELECT seq, order_no + row_number() OVER (PARTITION BY order_no ORDER BY seq) - 1 AS order_no,
    cnpj, ean, status, quantity, order_date, strategy FROM lines
), enriched AS (
  SELECT r.*, h.razao_social, h.sigla_uf, h.regiao, c.avg_price
  FROM renumbered r
  LEFT JOIN hospitals h ON r.cnpj IS NOT DISTINCT FROM h.cnpj
  LEFT JOIN catalog c ON r.ean IS NOT DISTINCT FROM c.ean
), priced_raw AS (
  SELECT *, avg_price * (1 + {regional_rate('regiao')}) * (1 + {annual_rate('order_date')}) AS unit_price
  FROM enriched
), priced AS (
  SELECT seq, order_no, {mask('cnpj')} AS cnpj, ean, status, quantity, order_date, strategy,
    razao_social, sigla_uf, regiao, unit_price,
    CASE WHEN status = 'Cancelado' THEN 0.0 ELSE quantity * unit_price END AS total_price
  FROM priced_raw
)"""

# Lines with cleaned keys (k), and the region of each hospital by its current registry record (hosp).
CLEANED_LINES_CTE = f"""cur AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC, razao_social NULLS FIRST,
    cnae_2_primaria NULLS FIRST, id_municipio NULLS FIRST, cep NULLS FIRST, numero NULLS FIRST,
    logradouro NULLS FIRST, bairro NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM establishments)
), hosp AS (
  SELECT c.cnpj, m.nome_regiao AS regiao FROM cur c LEFT JOIN municipalities m ON c.id_municipio = m.id_municipio
  WHERE c.rn = 1 AND starts_with(c.cnae_2_primaria, '86')
), k AS (
  SELECT seq, regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj, {strip('ean')} AS ean,
    CASE lower(nfc_normalize({strip('status')})) WHEN 'aceito' THEN 'Aceito'
      WHEN 'pendente de aceite' THEN 'Pendente de Aceite' WHEN 'em aprovação' THEN 'Em Aprovação'
      WHEN 'cancelado' THEN 'Cancelado' END AS canonical_status,
    quantity, order_date, strategy FROM lines
)"""
