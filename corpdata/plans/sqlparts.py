"""Shared fragments of the DuckDB statements that restate jobs as SQL.

The statements are tests of the Spark jobs: they read the same raw tables,
registered as views under their own names.
"""

PLAIN_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^ +| +$', '', 'g')"


def amount_sql(expr: str, type_: str = "DECIMAL(38,12)") -> str:
    """Commas as dots, spaces stripped, plain number -> exact decimal."""
    t = f"replace({strip_sql(expr)}, ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER_RE}') THEN TRY_CAST({t} AS {type_}) END)"


def plain_number_sql(expr: str) -> str:
    t = strip_sql(expr)
    return f"(CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


LATEST_LINES = """latest_lines AS (
  SELECT DISTINCT enterprise_number, file_name, landed_at, line_no, code, value
  FROM (SELECT *, max(landed_at) OVER (PARTITION BY enterprise_number, file_name) AS _m
        FROM filing_line) t
  WHERE landed_at = _m
)"""

FILE_YEAR = "TRY_CAST(nullif(regexp_extract(file_name, '^([0-9]{4})_', 1), '') AS INTEGER)"

GOLD_SUMS = f"""gold_sums AS (
  SELECT enterprise_number AS enterprise, {FILE_YEAR} AS year,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '70'), 0) AS chiffre_affaires,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '60'), 0) AS achats,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '71'), 0) AS variation_stocks,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '9901'), 0) AS ebit,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '9904'), 0) AS resultat_net,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code IN ('10','11','12','13','14','15')), 0) AS fonds_propres,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code = '100'), 0) AS capital_souscrit,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code IN ('54','55')), 0) AS tresorerie,
    coalesce(sum({amount_sql('value')}) FILTER (WHERE code IN ('17','43')), 0) AS dettes_financieres
  FROM latest_lines
  WHERE {FILE_YEAR} IS NOT NULL
  GROUP BY 1, 2
  HAVING bool_or(code IN ('70','60','71','9901','9904','54','55','17','43','100'))
)"""

GOLD_RAW = """gold_raw AS (
  SELECT enterprise, year,
    CAST(chiffre_affaires AS DOUBLE) AS chiffre_affaires, CAST(achats AS DOUBLE) AS achats,
    CAST(variation_stocks AS DOUBLE) AS variation_stocks, CAST(ebit AS DOUBLE) AS ebit,
    CAST(resultat_net AS DOUBLE) AS resultat_net, CAST(fonds_propres AS DOUBLE) AS fonds_propres,
    CAST(capital_souscrit AS DOUBLE) AS capital_souscrit, CAST(tresorerie AS DOUBLE) AS tresorerie,
    CAST(dettes_financieres AS DOUBLE) AS dettes_financieres,
    CAST(chiffre_affaires AS DOUBLE) - CAST(achats AS DOUBLE) + CAST(variation_stocks AS DOUBLE) AS marge_brute,
    CAST(resultat_net AS DOUBLE) / nullif(CAST(chiffre_affaires AS DOUBLE), 0) * 100 AS marge_nette,
    CAST(resultat_net AS DOUBLE) / nullif(CAST(fonds_propres AS DOUBLE), 0) * 100 AS roe,
    CAST(tresorerie AS DOUBLE) / nullif(CAST(dettes_financieres AS DOUBLE), 0) AS ratio_liquidite,
    CAST(dettes_financieres AS DOUBLE) / nullif(CAST(fonds_propres AS DOUBLE), 0) * 100 AS taux_endettement
  FROM gold_sums
)"""

GOLD = """gold AS (
  SELECT enterprise, year, chiffre_affaires, achats, variation_stocks, ebit, resultat_net,
    fonds_propres, capital_souscrit, tresorerie, dettes_financieres, marge_brute,
    coalesce(marge_nette, 0) AS marge_nette, coalesce(roe, 0) AS roe,
    coalesce(ratio_liquidite, 0) AS ratio_liquidite, coalesce(taux_endettement, 0) AS taux_endettement
  FROM gold_raw
  WHERE enterprise <> '' AND year <> 0
)"""

GOLD_CTES = ",\n".join([LATEST_LINES, GOLD_SUMS, GOLD_RAW, GOLD])
"""CTEs ending in ``gold``: the stored gold rows built from ``filing_line``."""


# ---------------------------------------------------------------- register

MISSING_TOKENS_SQL = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', "
                      "'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', "
                      "'1.#QNAN', '-1.#QNAN'")

REGISTER_TEXT_COLUMNS = {
    "enterprise": ["EnterpriseNumber", "Status", "JuridicalSituation", "TypeOfEnterprise",
                   "JuridicalForm", "JuridicalFormCAC", "StartDate"],
    "denomination": ["EntityNumber", "Language", "TypeOfDenomination", "Denomination"],
    "address": ["EntityNumber", "TypeOfAddress", "CountryFR", "Zipcode", "MunicipalityFR",
                "StreetFR", "HouseNumber", "Box", "DateStrikingOff"],
    "activity": ["EntityNumber", "ActivityGroup", "NaceVersion", "NaceCode", "Classification"],
    "contact": ["EntityNumber", "EntityContact", "ContactType", "Value"],
    "establishment": ["EstablishmentNumber", "StartDate", "EnterpriseNumber"],
    "code": ["Category", "Code", "Language", "Description"],
}


def nulled(table: str) -> str:
    """CTE ``<table>_n``: the extract with missing tokens made null."""
    cols = ", ".join(
        f'CASE WHEN "{c}" IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE "{c}" END AS "{c}"'
        for c in REGISTER_TEXT_COLUMNS[table])
    return f"{table}_n AS (SELECT {cols}, line_no FROM {table})"


REGISTER_NULLED = ",\n".join(nulled(t) for t in REGISTER_TEXT_COLUMNS)

DMY_DATE = "CAST(try_strptime({x}, '%d-%m-%Y') AS DATE)"

DICTIONARIES = """dicts AS (
  SELECT Category AS dictionary, Code, arg_max_null(Description, line_no) AS label
  FROM code_n WHERE Category IN ('Status', 'JuridicalForm') AND coalesce(Code, '') <> ''
    AND coalesce(Description, '') <> '' GROUP BY 1, 2
  UNION ALL
  SELECT 'Nace', Code, arg_min_null(Description, line_no)
  FROM code_n WHERE starts_with(Category, 'Nace') AND coalesce(Code, '') <> ''
    AND coalesce(Description, '') <> '' GROUP BY 2
)"""

LODGING_SQL = "('55100','55201','55202','55203','55204','55209','55300','55400','55900')"
EXCLUDED_FORMS_SQL = ("('110','114','116','117','301','302','303','310','320','330','340',"
                      "'350','400','411','412','413','414','415','416','417','418','419','420')")

KEPT_ACTIVITIES = """kept_act AS (
  SELECT r.* FROM (SELECT arg_min(a, a.line_no) AS r FROM
    (SELECT struct_pack(EntityNumber, ActivityGroup, NaceVersion, NaceCode, Classification, line_no) AS a,
            EntityNumber, NaceCode FROM activity_n WHERE EntityNumber IS NOT NULL) x
    GROUP BY EntityNumber, NaceCode)
)"""

SILVER = """silver AS (
  SELECT e.EnterpriseNumber, e.Status, st.label AS StatusLabel, e.JuridicalSituation,
    e.TypeOfEnterprise, e.JuridicalForm, jf.label AS JuridicalFormLabel, e.JuridicalFormCAC,
    CAST(try_strptime(e.StartDate, '%d-%m-%Y') AS DATE) AS StartDate, e.line_no,
    coalesce(d.v, []) AS denominations, coalesce(ad.v, []) AS addresses,
    coalesce(ac.v, []) AS activities, coalesce(c.v, []) AS contacts,
    coalesce(es.v, []) AS establishments
  FROM enterprise_n e
  LEFT JOIN (SELECT Code, label FROM dicts WHERE dictionary = 'Status') st ON st.Code = e.Status
  LEFT JOIN (SELECT Code, label FROM dicts WHERE dictionary = 'JuridicalForm') jf ON jf.Code = e.JuridicalForm
  LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, Language, TypeOfDenomination,
               Denomination, line_no) ORDER BY line_no) AS v
             FROM denomination_n WHERE TypeOfDenomination = '001' GROUP BY 1) d ON d.k = e.EnterpriseNumber
  LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, TypeOfAddress, CountryFR, Zipcode,
               MunicipalityFR, StreetFR, HouseNumber, Box, DateStrikingOff, line_no) ORDER BY line_no) AS v
             FROM address_n WHERE TypeOfAddress = 'REGO' GROUP BY 1) ad ON ad.k = e.EnterpriseNumber
  LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, ActivityGroup, NaceVersion, NaceCode,
               Classification, line_no, NaceLabel := n.label) ORDER BY line_no) AS v
             FROM kept_act LEFT JOIN (SELECT Code, label FROM dicts WHERE dictionary = 'Nace') n
               ON n.Code = kept_act.NaceCode GROUP BY 1) ac ON ac.k = e.EnterpriseNumber
  LEFT JOIN (SELECT EntityNumber AS k, list(struct_pack(EntityNumber, EntityContact, ContactType, Value,
               line_no) ORDER BY line_no) AS v
             FROM contact_n GROUP BY 1) c ON c.k = e.EnterpriseNumber
  LEFT JOIN (SELECT EnterpriseNumber AS k, list(struct_pack(EstablishmentNumber,
               StartDate := CAST(try_strptime(StartDate, '%d-%m-%Y') AS DATE), EnterpriseNumber, line_no)
               ORDER BY line_no) AS v
             FROM establishment_n GROUP BY 1) es ON es.k = e.EnterpriseNumber
)"""

MAIN_ACTIVITY = f"""main_activity AS (
  SELECT DISTINCT s.EnterpriseNumber, regexp_replace(s.EnterpriseNumber, '[^0-9]', '', 'g') AS enterprise_number,
    a.NaceCode, a.NaceLabel, a.NaceCode IN {LODGING_SQL} AS is_lodging
  FROM silver s, unnest(s.activities) AS t(a)
  WHERE a.Classification = 'MAIN' AND a.NaceCode IS NOT NULL
)"""

COHORT = f"""cohort AS (
  SELECT EnterpriseNumber FROM silver
  WHERE Status = 'AC' AND TypeOfEnterprise = '2'
    AND (JuridicalForm IS NULL OR JuridicalForm NOT IN {EXCLUDED_FORMS_SQL})
    AND len(list_filter(activities, lambda a: a.Classification = 'MAIN' AND a.NaceCode IN {LODGING_SQL})) > 0
)"""

SILVER_CTES = ",\n".join([REGISTER_NULLED, DICTIONARIES, KEPT_ACTIVITIES, SILVER])
