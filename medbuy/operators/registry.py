"""Company registry, municipality geography and the hospital / laboratory registries.

The municipality directory is a fixed-size dimension (one row per Brazilian
municipality, about 5,600 rows), so it is broadcast into the left joins; the
registry itself grows with the data and is only ever shuffled on its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medbuy.functions import mask_tax_id
from medbuy.operators.joins import sized_broadcast
from medbuy.schemas import (
    ESTABLISHMENT_TUPLE,
    GEOGRAPHY_COLUMNS,
    HOSPITAL_ACTIVITY_PREFIX,
    MUNICIPALITY_RENAMES,
)
from medbuy.operators import _sql as _q

REGISTRY_COLUMNS = ESTABLISHMENT_TUPLE + GEOGRAPHY_COLUMNS


def establishments_by_activity(establishments: DataFrame, prefix: str = HOSPITAL_ACTIVITY_PREFIX) -> DataFrame:
    """Registry rows whose primary activity code starts with `prefix` (exact text).

    A null code never matches; rows and repeats are kept unchanged. The prefix
    test reaches the Parquet scan as a `StringStartsWith` filter.
    """
    return establishments.where(F.col("cnae_2_primaria").startswith(prefix))


def distinct_establishments(establishments: DataFrame) -> DataFrame:
    """One row per distinct six-column establishment tuple; null equals null."""
    return establishments.select(*ESTABLISHMENT_TUPLE).distinct()


def conformed_municipalities(municipalities: DataFrame) -> DataFrame:
    """The municipality directory renamed to registry names and narrowed to eight columns.

    `cidade` holds the micro-region and `zona` the meso-region.
    """
    return municipalities.select(*[F.col(src).alias(dst) for src, dst in MUNICIPALITY_RENAMES])


def attach_geography(tuples: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Left-join conformed municipality columns onto establishment tuples by `id_municipio`.

    A null or unknown code keeps the tuple with null geography. The directory
    is broadcast when its measured size allows, else the join shuffles.
    """
    geo = conformed_municipalities(municipalities)
    geo = sized_broadcast(geo)
    joined = tuples.join(geo, tuples.id_municipio == geo.id_municipio, "left")
    return joined.select(*[tuples[c] for c in tuples.columns], *[geo[c] for c in GEOGRAPHY_COLUMNS])


def hospitals(establishments: DataFrame, prefix: str = HOSPITAL_ACTIVITY_PREFIX) -> DataFrame:
    """Distinct hospital tuples (activity code starting with `prefix`), unmasked."""
    return distinct_establishments(establishments_by_activity(establishments, prefix))


def hospital_registry(
    establishments: DataFrame, municipalities: DataFrame, masked: bool = True,
    prefix: str = HOSPITAL_ACTIVITY_PREFIX,
) -> DataFrame:
    """Hospitals with geography: one row per distinct hospital tuple.

    Tuples are not made unique per tax id, so a company that moved or was
    renamed has several rows. With `masked`, `cnpj` is in display form.
    """
    registry = attach_geography(hospitals(establishments, prefix), municipalities)
    return registry.withColumn("cnpj", mask_tax_id(F.col("cnpj"))) if masked else registry


def laboratory_registry(
    establishments: DataFrame, municipalities: DataFrame, maker_ids: DataFrame, masked: bool = True
) -> DataFrame:
    """Registered companies whose tax id is a price-sheet manufacturer id, with geography.

    `maker_ids` has one column `cnpj` (see `manufacturer_ids`); the match is
    exact text, so a null id never matches.
    """
    labs = establishments.join(maker_ids, "cnpj", "left_semi")
    registry = attach_geography(distinct_establishments(labs), municipalities)
    return registry.withColumn("cnpj", mask_tax_id(F.col("cnpj"))) if masked else registry


def hospitals_without_geography(establishments: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Hospital tuples whose municipality code finds no municipality."""
    codes = municipalities.select("id_municipio")
    return (
        hospitals(establishments)
        .join(codes, "id_municipio", "left_anti")
        .select("cnpj", "razao_social", "id_municipio")
    )


def multi_tuple_hospitals(establishments: DataFrame) -> DataFrame:
    """Hospital tax ids with two or more distinct tuples, which fan out order rows."""
    addresses = F.struct(F.col("cep"), F.col("numero"))
    return (
        hospitals(establishments)
        .groupBy("cnpj")
        .agg(
            F.count(F.lit(1)).alias("tuples"),
            F.count_distinct("razao_social").alias("names"),
            # count_distinct skips a null struct but not a struct of nulls,
            # so (null, null) addresses count as one value.
            F.count_distinct(addresses).alias("addresses"),
        )
        .where(F.col("tuples") >= 2)
    )


def hospital_count_by_state(registry: DataFrame) -> DataFrame:
    """Distinct hospitals and registry tuples per (regiao, sigla_uf)."""
    return registry.groupBy("regiao", "sigla_uf").agg(
        F.count_distinct("cnpj").alias("hospitals"), F.count(F.lit(1)).alias("tuples")
    )


def current_establishments(establishments: DataFrame) -> DataFrame:
    """One record per tax id: its latest yearly listing, and how many years it is listed.

    Among different rows of the latest year, the smallest by the remaining
    columns (binary order, nulls first) is kept. One aggregation, no window.
    """
    rest = ["razao_social", "cnae_2_primaria", "id_municipio", "cep", "numero", "logradouro", "bairro"]
    # Negating the year turns "latest year, then smallest text" into one min_by key.
    key = F.struct((-F.col("ano")).alias("neg_ano"), *[F.col(c) for c in rest])
    return (
        establishments.groupBy("cnpj")
        .agg(
            F.min_by(F.struct("ano", *rest), key).alias("r"),
            F.count_distinct("ano").alias("years_listed"),
        )
        .select("cnpj", "r.ano", *[f"r.{c}" for c in rest], "years_listed")
    )


ADDRESS_COLUMNS = ["id_municipio", "cep", "numero", "logradouro", "bairro"]
HISTORY_COLUMNS = ["cnpj", "valid_from", "valid_to", *ADDRESS_COLUMNS, "is_current"]


def establishment_address_history(establishments: DataFrame) -> DataFrame:
    """Address periods of each company over its listing years.

    Per tax id, distinct (year, address) rows are ordered by year then address
    (nulls first); a period starts where the address differs from the row
    before. `valid_to` is the next period's first year minus one, null for the
    last period, which is the current one.
    """
    rows = establishments.select("cnpj", "ano", *ADDRESS_COLUMNS).distinct()
    order = [F.col("ano").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in ADDRESS_COLUMNS]
    w = Window.partitionBy("cnpj").orderBy(*order)
    addr = F.struct(*ADDRESS_COLUMNS)
    starts = (
        rows.withColumn("prev", F.lag(addr).over(w))
        .where(F.col("prev").isNull() | ~F.col("prev").eqNullSafe(addr))
        .drop("prev")
    )
    w2 = Window.partitionBy("cnpj").orderBy(*order)
    nxt = F.lead("ano").over(w2)
    return starts.select(
        "cnpj",
        F.col("ano").alias("valid_from"),
        (nxt - 1).alias("valid_to"),
        *ADDRESS_COLUMNS,
        nxt.isNull().alias("is_current"),
    )


def merged_address_history(history: DataFrame, listing: DataFrame) -> DataFrame:
    """The history after a later year's listing, from the history and that listing alone.

    The first year of each period stands for all its years, as listings without a
    change add no period. A new address closes the current period and opens one.
    """
    starts = history.select("cnpj", F.col("valid_from").alias("ano"), *ADDRESS_COLUMNS)
    return establishment_address_history(starts.unionByName(listing.select("cnpj", "ano", *ADDRESS_COLUMNS)))


# Reference SQL (DuckDB) stating what the registry queries return -------------

_GEO = """m.nome AS municipio, m.nome_mesorregiao AS zona, m.nome_regiao AS regiao, m.sigla_uf,
    m.nome_uf AS estado, m.nome_microrregiao AS cidade, m.nome_regiao_intermediaria"""

SCAN_REGISTRY_SQL = "SELECT cnpj, razao_social, cnae_2_primaria, id_municipio, cep, numero FROM establishments"

DISTINCT_ESTABLISHMENTS_SQL = (
    "SELECT DISTINCT cnpj, razao_social, cnae_2_primaria, id_municipio, cep, numero FROM establishments"
)

ESTABLISHMENTS_BY_ACTIVITY_SQL = "SELECT * FROM establishments WHERE starts_with(cnae_2_primaria, '86')"

CONFORMED_MUNICIPALITIES_SQL = f"SELECT m.id_municipio, {_GEO} FROM municipalities m"

ESTABLISHMENTS_WITH_GEOGRAPHY_SQL = f"""WITH t AS ({DISTINCT_ESTABLISHMENTS_SQL})
SELECT t.*, {_GEO} FROM t LEFT JOIN municipalities m ON t.id_municipio = m.id_municipio"""

HOSPITAL_REGISTRY_SQL = f"""WITH {_q.HOSPITALS_CTE}
SELECT {_q.mask('cnpj')} AS cnpj, razao_social, cnae_2_primaria, id_municipio, cep, numero, municipio, zona,
  regiao, sigla_uf, estado, cidade, nome_regiao_intermediaria FROM hospitals"""

LABORATORY_REGISTRY_SQL = f"""WITH ids AS (SELECT DISTINCT {_q.unpunct('cnpj')} AS cnpj FROM price_sheet),
t AS (
  SELECT DISTINCT cnpj, razao_social, cnae_2_primaria, id_municipio, cep, numero FROM establishments
  WHERE cnpj IN (SELECT cnpj FROM ids WHERE cnpj IS NOT NULL)
)
SELECT {_q.mask('t.cnpj')} AS cnpj, t.razao_social, t.cnae_2_primaria, t.id_municipio, t.cep, t.numero, {_GEO}
FROM t LEFT JOIN municipalities m ON t.id_municipio = m.id_municipio"""

HOSPITALS_WITHOUT_GEOGRAPHY_SQL = f"""WITH {_q.HOSPITALS_CTE}
SELECT cnpj, razao_social, id_municipio FROM hospital_tuples h
WHERE NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.id_municipio = h.id_municipio)"""

MULTI_TUPLE_HOSPITALS_SQL = f"""WITH {_q.HOSPITALS_CTE}
SELECT cnpj, count(*) AS tuples, count(DISTINCT razao_social) AS names,
  count(DISTINCT (coalesce(cep, chr(0)) || chr(1) || coalesce(numero, chr(0)))) AS addresses
FROM hospital_tuples GROUP BY cnpj HAVING count(*) >= 2"""

HOSPITAL_COUNT_BY_STATE_SQL = f"""WITH {_q.HOSPITALS_CTE}
SELECT regiao, sigla_uf, count(DISTINCT {_q.mask('cnpj')}) AS hospitals, count(*) AS tuples
FROM hospitals GROUP BY regiao, sigla_uf"""

CURRENT_ESTABLISHMENTS_SQL = """WITH d AS (SELECT DISTINCT * FROM establishments),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cnpj ORDER BY ano DESC,
      razao_social NULLS FIRST, cnae_2_primaria NULLS FIRST, id_municipio NULLS FIRST, cep NULLS FIRST,
      numero NULLS FIRST, logradouro NULLS FIRST, bairro NULLS FIRST) AS rn,
    count(DISTINCT ano) OVER (PARTITION BY cnpj) AS years_listed
  FROM d
)
SELECT cnpj, ano, razao_social, cnae_2_primaria, id_municipio, cep, numero, logradouro, bairro, years_listed
FROM ranked WHERE rn = 1"""

ESTABLISHMENT_ADDRESS_HISTORY_SQL = """WITH d AS (
  SELECT DISTINCT cnpj, ano, id_municipio, cep, numero, logradouro, bairro FROM establishments
), o AS (
  SELECT *, lag(struct_pack(id_municipio, cep, numero, logradouro, bairro)) OVER w AS prev,
    row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY cnpj ORDER BY ano, id_municipio NULLS FIRST, cep NULLS FIRST,
    numero NULLS FIRST, logradouro NULLS FIRST, bairro NULLS FIRST)
), s AS (
  SELECT * FROM o WHERE rn = 1
    OR prev IS DISTINCT FROM struct_pack(id_municipio, cep, numero, logradouro, bairro)
)
SELECT cnpj, ano AS valid_from, lead(ano) OVER w2 - 1 AS valid_to, id_municipio, cep, numero, logradouro, bairro,
  lead(ano) OVER w2 IS NULL AS is_current
FROM s WINDOW w2 AS (PARTITION BY cnpj ORDER BY rn)"""
