"""Comparable statement figures from raw facts, whichever tags a company reports them under.

Filers tag the same figure differently, or report only its parts. Each
function here pivots the tags it knows into one row per filing and period
and takes, per measure, the first source that is present.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerpanel.operators.profiling import repair_sign
from ledgerpanel.schemas import INCOME_MEASURES

REVENUE_TAGS = [
    "Revenues", "SalesRevenueNet", "SalesRevenueGoodsNet", "SalesRevenueGoodsGross", "SalesRevenueServicesNet",
    "SalesRevenueServicesGross", "OtherSalesRevenueNet", "RevenueFromContractWithCustomerExcludingAssessedTax",
    "RevenueFromContractWithCustomerIncludingAssessedTax", "ExciseAndSalesTaxes",
    "RevenuesExcludingInterestAndDividends", "RegulatedAndUnregulatedOperatingRevenue",
    "HealthCareOrganizationPatientServiceRevenue", "ContractsRevenue", "RevenueOilAndGasServices",
    "InvestmentIncomeInterest", "GrossProfit", "GrossInvestmentIncomeOperating", "InterestAndDividendIncomeOperating",
]
COST_TAGS = ["CostOfRevenue", "CostOfGoodsAndServicesSold", "CostOfGoodsSold", "CostOfServices"]

#: Tags that add up to another tag. A part counts only where none of the tags above it is reported.
TAG_PARTS = {
    "CostOfGoodsAndServicesSold": [
        "CostOfGoodsAndServiceExcludingDepreciationDepletionAndAmortization", "CostOfGoodsAndServicesSoldDepreciationAndAmortization",
        "CostOfGoodsAndServicesSoldOverhead", "CostOfGoodsAndServicesEnergyCommoditiesAndServices"],
    "CostOfGoodsAndServicesSoldDepreciationAndAmortization": [
        "CostOfGoodsAndServicesSoldDepreciation", "CostOfGoodsAndServicesSoldAmortization"],
    "CostOfGoodsSold": [
        "CostOfGoodsSoldExcludingDepreciationDepletionAndAmortization", "CostOfGoodsSoldDepreciationDepletionAndAmortization"],
    "CostOfGoodsSoldDepreciationDepletionAndAmortization": ["CostOfGoodsSoldDepletion", "CostOfGoodsSoldDepreciation"],
    "CostOfServices": [
        "CostOfServicesExcludingDepreciationDepletionAndAmortization", "CostOfServicesDepreciationAndAmortization",
        "CostOfServicesCatering"],
    "CostOfServicesDepreciationAndAmortization": ["CostOfServicesDepreciation"],
    "SellingGeneralAndAdministrativeExpense": ["GeneralAndAdministrativeExpense", "SellingAndMarketingExpense"],
}
COST_TREE_TAGS = list(dict.fromkeys(["CostOfRevenue", *(t for top, parts in TAG_PARTS.items() if top.startswith("Cost") for t in (top, *parts))]))
EXPENSE_TAGS = ["SellingGeneralAndAdministrativeExpense", *TAG_PARTS["SellingGeneralAndAdministrativeExpense"], "ResearchAndDevelopmentExpense"]

RATE_EFFECT = "EffectOfExchangeRateOnCash"
ALL_CASH = "CashEquivalentsRestrictedCashAndRestrictedCashEquivalents"
RATE_EFFECT_TAGS = [RATE_EFFECT + end for end in (
    "", "AndCashEquivalents", ALL_CASH, f"{ALL_CASH}IncludingDisposalGroupAndDiscontinuedOperations",
    f"{ALL_CASH}DisposalGroupIncludingDiscontinuedOperations", "AndCashEquivalentsContinuingOperations", "ContinuingOperations",
    "AndCashEquivalentsDiscontinuedOperations", "DiscontinuedOperations")]
#: The change in cash over the period and the cash at its end, each in order of preference.
CASH_CHANGE_TAGS = [f"Cash{ALL_CASH}PeriodIncreaseDecreaseIncludingExchangeRateEffect", "CashAndCashEquivalentsPeriodIncreaseDecrease",
                    "CashPeriodIncreaseDecrease"]
CLOSING_CASH_TAGS = [
    f"Cash{ALL_CASH}IncludingDisposalGroupAndDiscontinuedOperations", f"Cash{ALL_CASH}DisposalGroupIncludingDiscontinuedOperations",
    f"Cash{ALL_CASH}", "CashAndCashEquivalentsAtCarryingValueIncludingDiscontinuedOperations", "CashAndCashEquivalentsAtCarryingValue",
    "CashAndDueFromBanks", "Cash"]
ACTIVITIES = ["Operating", "Financing", "Investing"]
ACTIVITY_TAGS = {x: {"total": [f"NetCashProvidedByUsedIn{x}Activities"],
                     "continuing": [f"NetCashProvidedByUsedIn{x}ActivitiesContinuingOperations"],
                     "discontinued": [f"CashProvidedByUsedIn{x}ActivitiesDiscontinuedOperations",
                                      f"CashProvidedByUsedInDiscontinuedOperations{x}Activities"]} for x in ACTIVITIES}

PRETAX = "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest"
PRETAX_BEFORE_EQUITY_METHOD = (
    "IncomeLossFromContinuingOperationsBeforeIncomeTaxesMinorityInterestAndIncomeLossFromEquityMethodInvestments"
)
CONTINUING = "IncomeLossFromContinuingOperations"
CONTINUING_WITH_MINORITY = "IncomeLossFromContinuingOperationsIncludingPortionAttributableToNoncontrollingInterest"
DISCONTINUED = "IncomeLossFromDiscontinuedOperationsNetOfTax"
DISCONTINUED_PARENT = "IncomeLossFromDiscontinuedOperationsNetOfTaxAttributableToReportingEntity"
INCOME_TAGS = [
    "IncomeTaxExpenseBenefit", "DeferredIncomeTaxExpenseBenefit", PRETAX, PRETAX_BEFORE_EQUITY_METHOD,
    "IncomeLossFromEquityMethodInvestments", CONTINUING, CONTINUING_WITH_MINORITY, DISCONTINUED, DISCONTINUED_PARENT,
    "ProfitLoss", "NetIncomeLoss", "NetIncomeLossAvailableToCommonStockholdersBasic",
    "NetIncomeLossAllocatedToLimitedPartners", "ProfitLossIncludingRedeemableNonControllingInterest",
    "OtherComprehensiveIncomeLossNetOfTax", "ComprehensiveIncomeNetOfTax", "IncomeLossAttributableToParent",
    "NetInvestmentIncome",
]

EQUITY_WITH_MINORITY = "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest"
TEMPORARY_EQUITY = "TemporaryEquityCarryingAmountAttributableToParent"
BALANCE_TAGS = [
    "Assets", "AssetsNet", "AssetsCurrent", "AssetsNoncurrent", "Liabilities", "LiabilitiesCurrent",
    "LiabilitiesNoncurrent", "LongTermDebtNoncurrent", EQUITY_WITH_MINORITY, "StockholdersEquity", "PartnersCapital",
    "PartnerCapital", TEMPORARY_EQUITY,
]
BALANCE_COLUMNS = ["Assets", "AssetsCurrent", "AssetsNoncurrent", "Liabilities", "LiabilitiesCurrent",
                   "LiabilitiesNoncurrent", "HolderEquity", "Equity"]


def tag_columns(num: DataFrame, keys: list[str], tags: list[str], flows: bool) -> DataFrame:
    """One row per key with a column per tag: its smallest parent-company US-dollar value.

    ``flows`` takes period facts, otherwise point-in-time facts. The tag
    filter reaches the scan, and the pivot combines rows before the shuffle.
    """
    period = F.col("qtrs") > 0 if flows else F.col("qtrs") == 0
    facts = num.where(F.col("coreg").isNull() & (F.col("uom") == "USD") & period & F.col("value").isNotNull()
                      & F.col("tag").isin(tags))
    return facts.groupBy(*keys).agg(*[F.min(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in tags])


def sum_present(*terms: Column) -> Column:
    """The sum of the terms that are present, null if none is."""
    total = reduce(lambda a, b: a + b, [F.coalesce(t, F.lit(0.0)) for t in terms])
    return F.when(F.coalesce(*terms).isNotNull(), total)


def or_zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def reported_or_parts(tag: str) -> Column:
    """A tag's own value, else the sum of its parts that have one, each found the same way."""
    parts = [reported_or_parts(part) for part in TAG_PARTS.get(tag, [])]
    return F.coalesce(tag, sum_present(*parts)) if parts else F.col(tag)


def revenue_sources() -> list[Column]:
    """Where revenues are found if they are not reported as such, in order of preference."""
    c = F.col
    return [
        c("SalesRevenueNet"),
        sum_present(F.coalesce("SalesRevenueGoodsNet", "SalesRevenueGoodsGross"),
                    F.coalesce("SalesRevenueServicesNet", "SalesRevenueServicesGross"), c("OtherSalesRevenueNet")),
        c("RevenueFromContractWithCustomerExcludingAssessedTax"),
        c("RevenueFromContractWithCustomerIncludingAssessedTax") - or_zero("ExciseAndSalesTaxes"),
        c("RevenuesExcludingInterestAndDividends"),
        sum_present(c("RegulatedAndUnregulatedOperatingRevenue"), c("HealthCareOrganizationPatientServiceRevenue"),
                    c("ContractsRevenue"), c("RevenueOilAndGasServices")),
        c("InvestmentIncomeInterest"),
    ]


def cost_sources() -> list[Column]:
    """Where the cost of revenue is found if it is not reported as such; overlapping parts count once."""
    return [reported_or_parts("CostOfGoodsAndServicesSold"),
            sum_present(reported_or_parts("CostOfGoodsSold"), reported_or_parts("CostOfServices"))]


def expense_sources() -> list[Column]:
    """Operating expenses from their parts."""
    return [sum_present(reported_or_parts("SellingGeneralAndAdministrativeExpense"), F.col("ResearchAndDevelopmentExpense"))]


def rate_effect_sources() -> list[Column]:
    """Where the effect of exchange rates on cash is found, in order of preference."""
    def first(*ends: str) -> Column:
        return F.coalesce(*[F.col(RATE_EFFECT + end) for end in ends])

    return [
        first(f"{ALL_CASH}IncludingDisposalGroupAndDiscontinuedOperations"),
        sum_present(first(ALL_CASH, "AndCashEquivalents", ""), first(f"{ALL_CASH}DisposalGroupIncludingDiscontinuedOperations")),
        sum_present(first("AndCashEquivalentsContinuingOperations", "ContinuingOperations"),
                    first("AndCashEquivalentsDiscontinuedOperations", "DiscontinuedOperations")),
    ]


def _revenue_figures(wide: DataFrame) -> dict[str, Column]:
    """Revenues, cost and gross profit of a table with one column per tag, each derived from the other two if need be."""
    c = F.col
    revenues = F.coalesce("Revenues", *revenue_sources())
    cost = F.coalesce(c("CostOfRevenue"), c("CostOfGoodsAndServicesSold"), sum_present(c("CostOfGoodsSold"), c("CostOfServices")))
    gross = c("GrossProfit")
    return {
        "Revenues": F.coalesce(revenues, cost + gross),
        "CostOfRevenue": F.coalesce(cost, revenues - gross),
        "GrossProfit": F.coalesce(gross, revenues - cost, c("GrossInvestmentIncomeOperating"), c("InterestAndDividendIncomeOperating")),
    }


def comparable_revenues(num: DataFrame) -> DataFrame:
    """Revenues, their cost and gross profit per filing and period."""
    wide = tag_columns(num, ["adsh", "ddate", "qtrs"], REVENUE_TAGS + COST_TAGS, flows=True)
    wide = wide.withColumns({t: F.abs(t) for t in COST_TAGS})
    out = wide.select("adsh", "ddate", "qtrs", *[v.alias(n) for n, v in _revenue_figures(wide).items()])
    return out.na.drop("all", subset=["Revenues", "CostOfRevenue", "GrossProfit"])


def comparable_operating_results(num: DataFrame) -> DataFrame:
    """Cost of revenue, gross profit, operating expenses and operating income per filing and period.

    Companies that report only overlapping parts of a figure get their sum,
    in which no part counts beside a reported total of it.
    """
    c = F.col
    tags = list(dict.fromkeys([*REVENUE_TAGS, *COST_TREE_TAGS, *EXPENSE_TAGS, "OperatingExpenses", "OperatingIncomeLoss"]))
    wide = tag_columns(num, ["adsh", "ddate", "qtrs"], tags, flows=True).withColumns({t: F.abs(t) for t in tags if t.startswith("CostOf")})
    plain = _revenue_figures(wide)
    wide = wide.select("*", plain["Revenues"].alias("_revenues"), plain["GrossProfit"].alias("_gross"),
                       F.coalesce(c("CostOfRevenue"), *cost_sources(), plain["CostOfRevenue"]).alias("_cost"))
    wide = wide.withColumn("_gross", F.coalesce(c("_gross"), c("_revenues") - c("_cost")))
    wide = wide.withColumn("_expenses", F.coalesce(c("OperatingExpenses"), c("_gross") - c("OperatingIncomeLoss"), *expense_sources()))
    out = wide.select("adsh", "ddate", "qtrs", c("_cost").alias("CostOfRevenue"), c("_gross").alias("GrossProfit"),
                      c("_expenses").alias("OperatingExpenses"),
                      F.coalesce(c("OperatingIncomeLoss"), c("_gross") - c("_expenses")).alias("OperatingIncomeLoss"))
    return out.na.drop("all", subset=out.columns[3:])


def comparable_cash_flows(num: DataFrame) -> DataFrame:
    """Net cash by activity, exchange effect, change in cash and closing cash per filing and period of up to four quarters.

    An activity that is not reported is 0. Closing cash is a point-in-time
    figure, so facts are dealt out by filing and date once, and each period
    takes it from there.
    """
    c = F.col
    activity = [t for kinds in ACTIVITY_TAGS.values() for tags in kinds.values() for t in tags]
    flows = [*activity, *RATE_EFFECT_TAGS, *CASH_CHANGE_TAGS]
    period = (F.col("qtrs").between(1, 4) & F.col("tag").isin(flows)) | ((F.col("qtrs") == 0) & F.col("tag").isin(CLOSING_CASH_TAGS))
    facts = num.where(F.col("coreg").isNull() & (F.col("uom") == "USD") & F.col("value").isNotNull() & period)
    wide = facts.repartition("adsh", "ddate").groupBy("adsh", "ddate", "qtrs").agg(
        *[F.min(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in [*flows, *CLOSING_CASH_TAGS]])
    closing = F.max(F.coalesce(*CLOSING_CASH_TAGS)).over(Window.partitionBy("adsh", "ddate"))
    wide = wide.withColumn("ClosingCash", closing).where("qtrs > 0")
    for x, tags in ACTIVITY_TAGS.items():
        total, cont, disc = (F.coalesce(*tags[k]) for k in ("total", "continuing", "discontinued"))
        wide = wide.withColumns({f"NetCash{x}": F.coalesce(total, sum_present(cont, disc)), "_c": cont, "_d": disc})
        total, cont, disc = c(f"NetCash{x}"), c("_c"), c("_d")
        wide = wide.withColumns({f"NetCash{x}Cont": F.coalesce(cont, total - disc, total, F.lit(0.0)),
                                 f"Cash{x}Disc": F.coalesce(disc, total - cont, F.lit(0.0))})
        cont, disc = c(f"NetCash{x}Cont"), c(f"Cash{x}Disc")
        wide = wide.withColumn(f"NetCash{x}", F.when((total == cont) & (disc != 0), cont + disc).otherwise(F.coalesce(total, F.lit(0.0))))
    wide = wide.withColumn("ExchangeRateEffect", F.coalesce(*rate_effect_sources(), F.lit(0.0)))
    parts = [c(f"NetCash{x}") for x in ACTIVITIES] + [c("ExchangeRateEffect")]
    change = F.coalesce(*CASH_CHANGE_TAGS, reduce(lambda a, b: a + b, parts))
    return wide.select("adsh", "ddate", "qtrs", *[n for x in ACTIVITIES for n in (f"NetCash{x}", f"NetCash{x}Cont", f"Cash{x}Disc")],
                       "ExchangeRateEffect", change.alias("CashPeriodChange"), "ClosingCash")


def comparable_net_income(num: DataFrame) -> DataFrame:
    """The way from pre-tax to net income per filing and period, with the sign of tax repaired."""
    c = F.col
    wide = tag_columns(num, ["adsh", "ddate", "qtrs"], INCOME_TAGS, flows=True)
    wide = wide.withColumn("tax", sum_present(c("IncomeTaxExpenseBenefit"), c("DeferredIncomeTaxExpenseBenefit")))
    wide = wide.withColumn("pretax", F.coalesce(
        c(PRETAX), c(PRETAX_BEFORE_EQUITY_METHOD) + or_zero("IncomeLossFromEquityMethodInvestments"), c(CONTINUING) + c("tax")
    ))
    wide = wide.withColumn("tax", repair_sign(wide, "pretax", "tax", "ProfitLoss"))
    wide = wide.withColumn("cont", F.coalesce(c(CONTINUING), c(CONTINUING_WITH_MINORITY), c("pretax") - c("tax")))
    discontinued = F.coalesce(c(DISCONTINUED), c(DISCONTINUED_PARENT), F.lit(0.0))
    wide = wide.withColumn("profit", F.coalesce(c("ProfitLoss"), c("cont") + discontinued, c("NetIncomeLoss")))
    out = wide.select(
        "adsh", "ddate", "qtrs",
        c("pretax").alias("PretaxIncomeLoss"),
        c("tax").alias("IncomeTaxExpense"),
        F.coalesce("cont", "profit").alias("ContinuingIncomeLoss"),
        c("profit").alias("ProfitLoss"),
        F.coalesce("NetIncomeLoss", "NetIncomeLossAvailableToCommonStockholdersBasic",
                   "NetIncomeLossAllocatedToLimitedPartners", "profit",
                   "ProfitLossIncludingRedeemableNonControllingInterest", "OtherComprehensiveIncomeLossNetOfTax",
                   "ComprehensiveIncomeNetOfTax", "IncomeLossAttributableToParent", "NetInvestmentIncome").alias("NetIncomeLoss"),
    )
    return out.na.drop("all", subset=out.columns[3:])


#: What each rule that fills a balance sheet does, by its number; 0 is a reported figure.
BALANCE_RULES = {
    0: "reported by the company",
    1: "assets are current plus non-current assets",
    2: "liabilities are current plus non-current liabilities",
    3: "assets are liabilities plus equity",
    4: "long-term debt stands in for non-current liabilities",
    5: "a total with a single known part equals that part",
    6: "a total without known parts is taken as current",
}


def _fill_one(s: Column) -> Column:
    """The balance with its next missing figure filled, by the first rule that applies, and that rule; unchanged if none does."""
    def one_missing(*names):
        return reduce(lambda a, b: a + b, [s[n].isNull().cast("int") for n in names]) == 1

    def identity(rule, total, a, b):
        return one_missing(total, a, b), (
            s.withField(total, F.coalesce(s[total], s[a] + s[b]))
            .withField(a, F.coalesce(s[a], s[total] - s[b]))
            .withField(b, F.coalesce(s[b], s[total] - s[a]))
            .withField("rule", F.lit(rule))
        )

    def take(rule, target, *sources):
        source = F.coalesce(*[s[n] for n in sources])
        return s[target].isNull() & source.isNotNull(), s.withField(target, source).withField("rule", F.lit(rule))

    rules = [
        identity(1, "Assets", "AssetsCurrent", "AssetsNoncurrent"),
        identity(2, "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"),
        identity(3, "Assets", "Liabilities", "Equity"),
        take(4, "LiabilitiesNoncurrent", "LongTermDebtNoncurrent"),
        take(5, "Assets", "AssetsCurrent", "AssetsNoncurrent"),
        take(5, "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"),
        take(6, "AssetsCurrent", "Assets"),
        take(6, "LiabilitiesCurrent", "Liabilities"),
    ]
    out = F.when(*rules[0])
    for rule in rules[1:]:
        out = out.when(*rule)
    return out.otherwise(s)


#: Figures that go by several tags, in order of preference.
BALANCE_SOURCES = {"Assets": ["Assets", "AssetsNet"],
                   "HolderEquity": [EQUITY_WITH_MINORITY, "StockholdersEquity", "PartnersCapital", "PartnerCapital"]}


def _balances(num: DataFrame) -> DataFrame:
    """``adsh, ddate, s``: the reported figures as a struct, and the tags of those that go by several."""
    wide = tag_columns(num, ["adsh", "ddate"], BALANCE_TAGS, flows=False)
    sources = {f"{name}Tag": F.coalesce(*[F.when(F.col(t).isNotNull(), F.lit(t)) for t in tags]) for name, tags in BALANCE_SOURCES.items()}
    wide = wide.withColumns(sources | {name: F.coalesce(*tags) for name, tags in BALANCE_SOURCES.items()})
    wide = wide.withColumn("Equity", F.col("HolderEquity") + or_zero(TEMPORARY_EQUITY))
    return wide.select("adsh", "ddate", *sources, F.struct(
        *BALANCE_COLUMNS, "LongTermDebtNoncurrent", F.when(F.lit(True), F.lit(0)).alias("rule")).alias("s"))


def complete_balance_sheets(num: DataFrame) -> DataFrame:
    """Balance-sheet totals and parts per filing and date, missing figures derived from the identities.

    Every derived figure can make another one derivable, so the rules start
    over after each; seven figures can be missing, so seven turns settle all.
    """
    turns = F.sequence(F.lit(1), F.lit(7))
    out = _balances(num).select("adsh", "ddate", F.aggregate(turns, F.col("s"), lambda s, _: _fill_one(s)).alias("s"))
    return out.select("adsh", "ddate", *[F.col("s")[n].alias(n) for n in BALANCE_COLUMNS]).na.drop("all", subset=BALANCE_COLUMNS)


def explain_balance_sheets(num: DataFrame) -> DataFrame:
    """One row per figure of a completed balance sheet: its value, the rule that gave it, and the tag it was taken from."""
    steps = F.aggregate(F.sequence(F.lit(1), F.lit(7)), F.array("s"), lambda a, _: F.array_append(a, _fill_one(F.element_at(a, -1))))

    def first_known(name: str) -> Column:
        return F.get(F.filter("steps", lambda s: s[name].isNotNull()), F.lit(0))

    figures = []
    for name in BALANCE_COLUMNS:
        first = first_known(name)
        tag = F.col({"Assets": "AssetsTag", "HolderEquity": "HolderEquityTag", "Equity": "HolderEquityTag"}[name]) if name in (
            "Assets", "HolderEquity", "Equity") else F.lit(name)
        figures.append(F.struct(
            F.lit(name).alias("measure"), first[name].alias("value"), first["rule"].alias("rule"),
            F.when(first["rule"] == 0, tag).when(first["rule"] == 4, F.lit("LongTermDebtNoncurrent")).alias("source")))
    rows = _balances(num).withColumn("steps", steps).select("adsh", "ddate", F.explode(F.array(*figures)).alias("f")).select(
        "adsh", "ddate", "f.*").where("value IS NOT NULL")
    texts = F.create_map(*[F.lit(x) for pair in BALANCE_RULES.items() for x in pair])
    return rows.withColumn("description", texts[F.col("rule")])


def complete_income_statements(income: DataFrame) -> DataFrame:
    """Standardized income rows with the signs of tax and minority interest repaired and derivable figures filled.

    Each step fills one measure where it is null and sees the results of the steps before it.
    """
    c = F.col
    revenues, cost, gross, expenses, operating = (
        c(n) for n in ("Revenues", "CostOfRevenue", "GrossProfit", "OperatingExpenses", "OperatingIncomeLoss"))
    pretax, tax, cont, disc, profit, minority, net = (
        c(n) for n in ("PretaxIncomeLoss", "IncomeTaxExpense", "ContinuingIncomeLoss", "DiscontinuedIncomeLoss",
                       "ProfitLoss", "NoncontrollingIncome", "NetIncomeLoss"))
    out = income.select("adsh", "qtrs", *INCOME_MEASURES).withColumns({
        "IncomeTaxExpense": repair_sign(income, "PretaxIncomeLoss", "IncomeTaxExpense", "ProfitLoss"),
        "NoncontrollingIncome": repair_sign(income, "ProfitLoss", "NoncontrollingIncome", "NetIncomeLoss"),
    })
    steps = [
        ("Revenues", cost + gross, gross),
        ("GrossProfit", revenues - cost, revenues),
        ("CostOfRevenue", revenues - gross),
        ("OperatingExpenses", gross - operating),
        ("OperatingIncomeLoss", gross - expenses),
        ("ContinuingIncomeLoss", pretax - tax),
        ("ProfitLoss", cont + disc, cont, net),
        ("ContinuingIncomeLoss", profit),
        ("PretaxIncomeLoss", cont + tax, cont),
        ("IncomeTaxExpense", pretax - cont),
        ("DiscontinuedIncomeLoss", F.lit(0.0)),
        ("ContinuingIncomeLoss", pretax),
        ("ProfitLoss", cont + disc),
        ("NetIncomeLoss", profit),
        ("NoncontrollingIncome", profit - net),
    ]
    for name, *sources in steps:
        out = out.withColumn(name, F.coalesce(c(name), *sources))
    return out
