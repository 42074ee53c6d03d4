"""Company register: loading, code dictionaries, nesting and cleaning.

The register arrives as flat extracts (enterprise plus five child tables and a
code table).  Children are filtered, de-duplicated and labelled while still
flat, then nested with one aggregation per child keyed on the company number;
all five nested children come out hash-partitioned on that key, so the joins
back to ``enterprise`` add no further shuffle of the children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corpdata.functions.dates import register_date
from corpdata.functions.numbers import digits

# Missing-value tokens of the extracts: a value exactly equal to one becomes null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
                  "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
                  "1.#QNAN", "-1.#QNAN")

# NACE codes of the lodging sector.
LODGING_CODES = ("55100", "55201", "55202", "55203", "55204", "55209", "55300", "55400",
                 "55900")

# Legal forms left out of the lodging cohort.
EXCLUDED_FORMS = ("110", "114", "116", "117", "301", "302", "303", "310", "320", "330",
                  "340", "350", "400", "411", "412", "413", "414", "415", "416", "417",
                  "418", "419", "420")

# Legal forms exempt from the notarial-deed check.
DEED_EXEMPT_FORMS = ("009", "017", "018", "025", "026", "027", "051", "052")

ACTIVE_STATUS = "AC"
LEGAL_PERSON = "2"
MAIN = "MAIN"
LEGAL_NAME = "001"
REGISTERED_SEAT = "REGO"

# child array name -> (table, key column matched against EnterpriseNumber)
CHILDREN = {
    "denominations": ("denomination", "EntityNumber"),
    "addresses": ("address", "EntityNumber"),
    "activities": ("activity", "EntityNumber"),
    "contacts": ("contact", "EntityNumber"),
    "establishments": ("establishment", "EnterpriseNumber"),
}


def null_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Every text value exactly equal to a missing token becomes null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(~c.isin(*tokens), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def read_extract_csv(spark, path: str, multiline: bool = False, columns=None) -> DataFrame:
    """Read one register CSV extract with every column as text.

    No type inference; doubled quotes are escapes.  ``columns`` are taken from
    the header unless given.  An extract without ``line_no`` gets one in file
    order (increasing, not contiguous).  ``multiline`` lets values hold line
    breaks; lines must then end in LF.  Missing tokens are not yet nulled.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if multiline:
        reader = reader.option("lineSep", "\n")
    columns = columns or reader.csv(path).columns
    df = reader.schema(", ".join(f"`{c}` string" for c in columns)).csv(path)
    return df if "line_no" in columns else df.withColumn("line_no", F.monotonically_increasing_id())


def write_extract_csv(df: DataFrame, path: str) -> None:
    """Write a register table as CSV: a header, every value in quotes, null as an empty field."""
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("lineSep", "\n").csv(path))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of an all-text table: rows, nulls, distinct values, smallest and greatest value.

    Rows become (column, value) pairs that are counted before anything else, so
    one shuffle serves all columns and a frequent value is one row in it.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                for c in df.columns]))
    values = (df.select(cells.alias("c")).select("c.*").groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("_n")))
    found = (values.groupBy("column")
             .agg(F.sum("_n").alias("n_rows"),
                  F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("n_null"),
                  F.count("value").alias("n_distinct"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    names = df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("n_rows", "n_null", "n_distinct")]
    return names.join(found, "column", "left").select("column", *counts, "min_value", "max_value")


def first_legal_names(denomination: DataFrame) -> DataFrame:
    """``EnterpriseNumber, name``: each entity's first legal name in file order, which may be null."""
    return (denomination.filter(F.col("TypeOfDenomination") == LEGAL_NAME)
            .groupBy(F.col("EntityNumber").alias("EnterpriseNumber"))
            .agg(F.min_by("Denomination", "line_no").alias("name")))


# ---------------------------------------------------------------- dictionaries

def code_dictionaries(code: DataFrame) -> DataFrame:
    """Code -> label tables: ``Status``, ``JuridicalForm`` and ``Nace``.

    For status and legal form the row with the greatest ``line_no`` wins; all
    ``Nace*`` categories share one table where the smallest ``line_no`` wins.
    Language is ignored; rows with a null or empty code or label are skipped.
    """
    usable = code.filter(F.col("Code").isNotNull() & (F.col("Code") != "")
                         & F.col("Description").isNotNull() & (F.col("Description") != ""))
    last = (usable.filter(F.col("Category").isin("Status", "JuridicalForm"))
            .groupBy(F.col("Category").alias("dictionary"), "Code")
            .agg(F.max_by("Description", "line_no").alias("label")))
    nace = (usable.filter(F.col("Category").startswith("Nace"))
            .groupBy(F.lit("Nace").alias("dictionary"), "Code")
            .agg(F.min_by("Description", "line_no").alias("label")))
    return last.unionByName(nace)


def dictionary(dicts: DataFrame, name: str, code_col: str, label_col: str) -> DataFrame:
    """One dictionary as ``(code_col, label_col)``.

    No broadcast hint: the join strategy follows the dictionary's measured
    size (plan-time statistics of the code table, then adaptive execution's
    run-time size check), so a dictionary is broadcast only while it is small
    and joined by shuffle otherwise, without an extra counting job per query.
    """
    return (dicts.filter(F.col("dictionary") == name)
            .select(F.col("Code").alias(code_col), F.col("label").alias(label_col)))


# ---------------------------------------------------------------- nesting

def nest_child(child: DataFrame, key: str, name: str, order: str = "line_no") -> DataFrame:
    """``(EnterpriseNumber, name)`` with the child rows as structs ordered by ``order``.

    Null keys never match.  Repeated child rows are all kept.
    """
    cols = child.columns
    item = F.struct(F.col(order).alias("_o"), F.struct(*cols).alias("_v"))
    return (child.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("EnterpriseNumber"))
            .agg(F.sort_array(F.collect_list(item)).alias("_a"))
            .select("EnterpriseNumber", F.transform("_a", lambda x: x["_v"]).alias(name)))


def attach_children(enterprise: DataFrame, nested: dict[str, DataFrame]) -> DataFrame:
    """Left-join nested children; a company without children gets ``[]``."""
    out = enterprise
    for name, df in nested.items():
        out = out.join(df, "EnterpriseNumber", "left")
    return out.select(*enterprise.columns,
                      *[F.coalesce(F.col(n), F.array()).alias(n) for n in nested])


def enterprise_nest(reg: dict[str, DataFrame]) -> DataFrame:
    """Each enterprise with its five child arrays, children whole and in file order."""
    nested = {name: nest_child(reg[table], key, name) for name, (table, key) in CHILDREN.items()}
    return attach_children(reg["enterprise"], nested)


# ---------------------------------------------------------------- silver

def first_per_code(activity: DataFrame) -> DataFrame:
    """First activity row (by ``line_no``) of each (entity, NaceCode); null codes count as one.

    An aggregation rather than a window, so partial aggregation absorbs a
    company that lists very many activities.
    """
    cols = activity.columns
    return (activity.groupBy("EntityNumber", "NaceCode")
            .agg(F.min_by(F.struct(*cols), "line_no").alias("_r"))
            .select("_r.*"))


def silver_children(reg: dict[str, DataFrame], dicts: DataFrame) -> dict[str, DataFrame]:
    """Cleaned flat children, ready to nest."""
    nace = dictionary(dicts, "Nace", "NaceCode", "NaceLabel")
    acts = first_per_code(reg["activity"])
    acts = acts.join(nace, "NaceCode", "left").select(*reg["activity"].columns, "NaceLabel")
    est = reg["establishment"].withColumn("StartDate", register_date("StartDate"))
    return {
        "denominations": reg["denomination"].filter(F.col("TypeOfDenomination") == LEGAL_NAME),
        "addresses": reg["address"].filter(F.col("TypeOfAddress") == REGISTERED_SEAT),
        "activities": acts,
        "contacts": reg["contact"],
        "establishments": est,
    }


SILVER_ENTERPRISE_COLUMNS = ("EnterpriseNumber", "Status", "StatusLabel", "JuridicalSituation",
                             "TypeOfEnterprise", "JuridicalForm", "JuridicalFormLabel",
                             "JuridicalFormCAC", "StartDate", "line_no")


def silver_enterprise(enterprise: DataFrame, dicts: DataFrame) -> DataFrame:
    """Enterprise rows with an ISO start date and status and legal-form labels."""
    status = dictionary(dicts, "Status", "Status", "StatusLabel")
    form = dictionary(dicts, "JuridicalForm", "JuridicalForm", "JuridicalFormLabel")
    return (enterprise.withColumn("StartDate", register_date("StartDate"))
            .join(status, "Status", "left")
            .join(form, "JuridicalForm", "left")
            .select(*SILVER_ENTERPRISE_COLUMNS))


def silver(reg: dict[str, DataFrame], dicts: DataFrame) -> DataFrame:
    """Silver enterprises: cleaned, labelled, with filtered child arrays."""
    kids = silver_children(reg, dicts)
    nested = {name: nest_child(df, CHILDREN[name][1], name) for name, df in kids.items()}
    return attach_children(silver_enterprise(reg["enterprise"], dicts), nested)


# ---------------------------------------------------------------- selection

def form_allowed(c: Column, excluded=EXCLUDED_FORMS) -> Column:
    """True for a null form or one outside ``excluded`` (SQL NOT IN alone drops nulls)."""
    return c.isNull() | ~c.isin(*excluded)


def lodging_main(codes=LODGING_CODES):
    """Predicate (a function of one activity struct): a MAIN activity with a lodging code."""
    return lambda a: (a["Classification"] == MAIN) & a["NaceCode"].isin(*codes)


def cohort_stages(silver_df: DataFrame) -> DataFrame:
    """Silver companies with one boolean per cohort-selection stage."""
    active = F.col("Status") == ACTIVE_STATUS
    legal = active & (F.col("TypeOfEnterprise") == LEGAL_PERSON)
    form_ok = legal & form_allowed(F.col("JuridicalForm"))
    lodging = form_ok & F.exists("activities", lodging_main())
    return silver_df.select("EnterpriseNumber",
                            F.coalesce(active, F.lit(False)).alias("active"),
                            F.coalesce(legal, F.lit(False)).alias("legal_person"),
                            F.coalesce(form_ok, F.lit(False)).alias("form_ok"),
                            F.coalesce(lodging, F.lit(False)).alias("lodging_main"))


def sector_cohort(silver_df: DataFrame) -> DataFrame:
    """Active lodging-sector legal persons (``EnterpriseNumber`` dotted)."""
    return cohort_stages(silver_df).filter("lodging_main").select("EnterpriseNumber")


def sector_cohort_flat(reg: dict[str, DataFrame], codes=LODGING_CODES,
                       excluded=EXCLUDED_FORMS) -> DataFrame:
    """The same cohort as :func:`sector_cohort`, from the flat extracts.

    Activities are de-duplicated first (as silver keeps them), then the kept
    MAIN lodging rows are semi-joined to the selected enterprises; no child
    arrays are built.
    """
    kept = first_per_code(reg["activity"].filter(F.col("EntityNumber").isNotNull()))
    lodging = (kept.filter((F.col("Classification") == MAIN) & F.col("NaceCode").isin(*codes))
               .select(F.col("EntityNumber").alias("EnterpriseNumber")))
    ent = reg["enterprise"].filter((F.col("Status") == ACTIVE_STATUS)
                                   & (F.col("TypeOfEnterprise") == LEGAL_PERSON)
                                   & form_allowed(F.col("JuridicalForm"), excluded))
    return ent.join(lodging, "EnterpriseNumber", "left_semi").select("EnterpriseNumber")


def notary_eligibility(form: Column, status: Column, active: str = "Active",
                       exempt=DEED_EXEMPT_FORMS) -> Column:
    """True when ``status`` equals ``active`` and the form is not deed-exempt (null passes)."""
    return F.coalesce(status == F.lit(active), F.lit(False)) & form_allowed(form, exempt)


def main_activities(silver_df: DataFrame, codes=LODGING_CODES) -> DataFrame:
    """Each company's kept MAIN activities with a code, label and lodging flag."""
    acts = silver_df.select("EnterpriseNumber", F.explode("activities").alias("a"))
    return (acts.filter((F.col("a.Classification") == MAIN) & F.col("a.NaceCode").isNotNull())
            .select("EnterpriseNumber",
                    digits("EnterpriseNumber").alias("enterprise_number"),
                    F.col("a.NaceCode").alias("NaceCode"),
                    F.col("a.NaceLabel").alias("NaceLabel"),
                    F.col("a.NaceCode").isin(*codes).alias("is_lodging"))
            .dropDuplicates(["EnterpriseNumber", "NaceCode"]))


def main_activities_flat(reg: dict[str, DataFrame], dicts: DataFrame,
                         codes=LODGING_CODES) -> DataFrame:
    """The same rows as :func:`main_activities`, from the flat extracts."""
    kept = first_per_code(reg["activity"].filter(F.col("EntityNumber").isNotNull()))
    main = (kept.filter((F.col("Classification") == MAIN) & F.col("NaceCode").isNotNull())
            .select(F.col("EntityNumber").alias("EnterpriseNumber"), "NaceCode")
            .join(reg["enterprise"].select("EnterpriseNumber"), "EnterpriseNumber", "left_semi"))
    nace = dictionary(dicts, "Nace", "NaceCode", "NaceLabel")
    return (main.join(nace, "NaceCode", "left")
            .select("EnterpriseNumber", digits("EnterpriseNumber").alias("enterprise_number"),
                    "NaceCode", "NaceLabel", F.col("NaceCode").isin(*codes).alias("is_lodging")))
