"""Statement standardization: raw filing facts to standard balance, income and cash-flow measures.

Rules are small frozen specs that turn into Column expressions. Stages run
in order: de-duplicate facts, normalize signs, spread closing cash (cash
flows), pivot to one row per filing and period length, apply the rule
passes, attach filer metadata, validate identities. Each rule that changes
a value is recorded in the row's ``rules`` array, so audits are plain
aggregations over that column. Everything is per-row expressions and
hash aggregations keyed by filing: no step gathers a company or a tag in
one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpanel.functions.scalars import parse_yyyymmdd
from ledgerpanel.operators import comparable
from ledgerpanel.operators import filings as fops
from ledgerpanel.operators.profiling import error_category
from ledgerpanel.schemas import BALANCE_MEASURES, CASHFLOW_MEASURES, INCOME_MEASURES


# ---- rule specs ------------------------------------------------------------------------------------

@dataclass(frozen=True)
class Precedence:
    """Fill an empty target from the first present source tag."""
    name: str
    target: str
    sources: tuple[str, ...]


@dataclass(frozen=True)
class FirstOf:
    """Fill an empty target from the first of several expressions that has a value; ``tags`` are the columns they read."""
    name: str
    target: str
    tags: tuple[str, ...]
    sources: Callable[[], list[Column]]


@dataclass(frozen=True)
class SumFill:
    """Fill an empty total from the sum of its present parts; stays null with no parts."""
    name: str
    target: str
    parts: tuple[str, ...]


@dataclass(frozen=True)
class Identity:
    """For total = a + sign × b, derive whichever single term is missing."""
    name: str
    total: str
    a: str
    b: str
    sign: int = 1


@dataclass(frozen=True)
class Defaults:
    """A lone part, first or second, becomes the total; a lone total goes to the first part; the other part becomes 0."""
    name: str
    total: str
    first: str
    second: str


@dataclass(frozen=True)
class Zero:
    """Listed columns that are still empty become 0."""
    name: str
    cols: tuple[str, ...]


@dataclass(frozen=True)
class SignRepair:
    """Flip ``term`` when base + term = result holds instead of base − term = result."""
    name: str
    base: str
    term: str
    result: str


@dataclass(frozen=True)
class Swap:
    """Swap a total and one of its parts when the part exceeds the total."""
    name: str
    total: str
    part: str


@dataclass(frozen=True)
class ContinuingMixup:
    """Continuing operations reported as the total: when both are equal and a discontinued part
    exists, the total becomes the sum of the parts."""
    name: str
    total: str
    cont: str
    disc: str


def _rule_exprs(rule, c) -> dict[str, Column]:
    """New values of the columns a rule touches, from the current columns ``c``."""
    if isinstance(rule, Precedence):
        return {rule.target: F.coalesce(c(rule.target), *[c(s) for s in rule.sources])}
    if isinstance(rule, FirstOf):
        return {rule.target: F.coalesce(c(rule.target), *rule.sources())}
    if isinstance(rule, SumFill):
        parts = [c(p) for p in rule.parts]
        any_present = reduce(lambda x, y: x | y, [p.isNotNull() for p in parts])
        total = reduce(lambda x, y: x + y, [F.coalesce(p, F.lit(0.0)) for p in parts])
        return {rule.target: F.coalesce(c(rule.target), F.when(any_present, total))}
    if isinstance(rule, Identity):
        t, a, b = c(rule.total), c(rule.a), c(rule.b)
        s = float(rule.sign)
        return {rule.total: F.coalesce(t, a + s * b), rule.a: F.coalesce(a, t - s * b), rule.b: F.coalesce(b, (t - a) * s)}
    if isinstance(rule, Defaults):
        t, x, y = c(rule.total), c(rule.first), c(rule.second)
        lone_first = t.isNull() & x.isNotNull() & y.isNull()
        lone_second = t.isNull() & x.isNull() & y.isNotNull()
        lone_total = t.isNotNull() & x.isNull() & y.isNull()
        return {
            rule.total: F.when(lone_first, x).when(lone_second, y).otherwise(t),
            rule.first: F.when(lone_total, t).when(lone_second, F.lit(0.0)).otherwise(x),
            rule.second: F.when(lone_first | lone_total, F.lit(0.0)).otherwise(y),
        }
    if isinstance(rule, Zero):
        return {col: F.coalesce(c(col), F.lit(0.0)) for col in rule.cols}
    if isinstance(rule, SignRepair):
        p, t, r = c(rule.base), c(rule.term), c(rule.result)
        return {rule.term: F.when((p + t == r) & (p - t != r), -t).otherwise(t)}
    if isinstance(rule, Swap):
        t, p = c(rule.total), c(rule.part)
        swap = t.isNotNull() & p.isNotNull() & (p > t)
        return {rule.total: F.when(swap, p).otherwise(t), rule.part: F.when(swap, t).otherwise(p)}
    if isinstance(rule, ContinuingMixup):
        t, k, d = c(rule.total), c(rule.cont), c(rule.disc)
        mixed = t.isNotNull() & k.isNotNull() & d.isNotNull() & (d != 0) & (t == k)
        return {rule.total: F.when(mixed, k + d).otherwise(t)}
    raise TypeError(f"unknown rule {rule!r}")


def describe_rule(rule) -> str:
    """What a rule does, in words."""
    if isinstance(rule, Precedence):
        return f"{rule.target}, if empty, is the first present of {', '.join(rule.sources)}"
    if isinstance(rule, FirstOf):
        return f"{rule.target}, if empty, is taken from other tags or the sum of its parts: {', '.join(rule.tags)}"
    if isinstance(rule, SumFill):
        return f"{rule.target}, if empty, is the sum of {', '.join(rule.parts)}, as present"
    if isinstance(rule, Identity):
        terms = [t for t in (rule.a, rule.b) if not t.startswith("_")]
        return f"a single missing term follows from {rule.total} = {(' + ' if rule.sign > 0 else ' - ').join(terms)}"
    if isinstance(rule, Defaults):
        return f"a lone part, {rule.first} or {rule.second}, is {rule.total}; a lone {rule.total} is {rule.first}; the other part is 0"
    if isinstance(rule, Zero):
        return f"0 where still empty: {', '.join(rule.cols)}"
    if isinstance(rule, SignRepair):
        return f"{rule.term} changes sign if {rule.base} plus it, and not minus it, equals {rule.result}"
    if isinstance(rule, Swap):
        return f"{rule.total} and {rule.part} trade places if the part exceeds the total"
    return f"{rule.total} is {rule.cont} plus {rule.disc} if only the continuing part was reported as the total"


def _reads(rule) -> set[str]:
    names = set()
    for k, v in rule.__dict__.items():
        if k == "name":
            continue
        names.update(x for x in (v if isinstance(v, tuple) else (v,)) if isinstance(x, str))
    return names


def rule_stages(rules: list) -> list[list]:
    """Group consecutive rules so that no rule reads or writes a column written earlier in its group.

    Every group becomes one projection, so independent rules (such as the
    precedence fills) share a single select while dependent rules still see
    their predecessors' results.
    """
    stages: list[list] = []
    written: set[str] = set()
    for rule in rules:
        writes = set(_rule_exprs(rule, F.col))
        if stages and not ((_reads(rule) | writes) & written):
            stages[-1].append(rule)
            written |= writes
        else:
            stages.append([rule])
            written = set(writes)
    return stages


def apply_rules(df: DataFrame, rules: list, passes: int = 1) -> DataFrame:
    """Apply rules in order (``passes`` times), logging each rule that changes a value.

    Rules are grouped into stages of independent rules, one projection per
    stage, which keeps expressions shallow and the plan short.
    """
    if "rules" not in df.columns:
        df = df.withColumn("rules", F.array().cast("array<string>"))
    for stage in rule_stages(list(rules) * passes):
        new: dict[str, Column] = {}
        fired = []
        for rule in stage:
            exprs = _rule_exprs(rule, F.col)
            changed = reduce(lambda x, y: x | y, [~F.col(k).eqNullSafe(v) for k, v in exprs.items()])
            fired.append(F.when(changed, F.lit(rule.name)))
            new.update(exprs)
        names = F.filter(F.array(*fired), lambda x: x.isNotNull())
        cols = [new[c].alias(c) if c in new else F.col(c) for c in df.columns if c != "rules"]
        df = df.select(*cols, F.array_union(F.col("rules"), names).alias("rules"))
    return df


# ---- fact preparation ------------------------------------------------------------------------------

def pick_facts(facts: DataFrame, tags: list[str], max_qtrs: int | None = None) -> DataFrame:
    """One value per (adsh, qtrs, tag): the first report, then the earliest line, then the smallest present value.

    This is the fact de-duplication and the choice between reports in a
    single aggregation; it is the only struct-ordered (sort-based)
    aggregation on the standardization path.
    """
    if max_qtrs is not None:
        facts = facts.where(F.col("qtrs") <= max_qtrs)
    facts = facts.where(F.col("tag").isin(tags))
    best = F.min(F.struct("report", "line", F.col("value").isNull().alias("vnull"), "value")).alias("b")
    return facts.groupBy("adsh", "qtrs", "tag").agg(best, F.first("ddate").alias("ddate")).select(
        "adsh", "qtrs", "tag", "ddate", F.col("b.report").alias("report"), F.col("b.value").alias("value")
    )


def pivot_statement(picked: DataFrame, tags: list[str]) -> DataFrame:
    """One row per (adsh, qtrs) with one column per listed tag.

    Input has one value per (adsh, qtrs, tag), so each column is a plain
    numeric ``max`` - a hash aggregation with map-side partial results.
    """
    cols = [F.max(F.when(F.col("tag") == t, F.col("value"))).alias(t) for t in tags]
    return picked.groupBy("adsh", "qtrs").agg(F.min("report").alias("report"), F.first("ddate").alias("ddate"), *cols)


def present(wide: DataFrame, sub: DataFrame) -> DataFrame:
    """Filer metadata per row; one name per company (its latest filing's name)."""
    names = sub.groupBy("cik").agg(F.max_by("name", F.struct("filed", "adsh")).alias("name"))
    meta = sub.select("adsh", "cik", "form", "fye", "fy", "fp", "filed", "period").join(names, "cik", "left")
    return wide.join(meta, "adsh", "inner").withColumn("date", parse_yyyymmdd("period")).drop("period")


def validate(df: DataFrame, checks: dict[str, tuple[str, list[tuple[str, int]]]]) -> DataFrame:
    """Add ``val_<check>`` error categories: 0 exact, 1 under 1%, 5, 10, 99; null if not computable.

    A check without terms asks whether the figure is there: 0 if it is, else 99.
    """
    cols = {}
    for name, (lhs, terms) in checks.items():
        if not terms:
            cols[f"val_{name}"] = F.when(F.col(lhs).isNull(), 99).otherwise(0)
            continue
        rhs = reduce(lambda x, y: x + y, [F.col(t) * float(s) for t, s in terms])
        cols[f"val_{name}"] = error_category(F.col(lhs), rhs)
    return df.withColumns(cols)


def validation_overview(df: DataFrame, checks: list[str]) -> DataFrame:
    """Rows and share per (check, category)."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(f"val_{c}").alias("category")) for c in checks])).alias("x")).select("x.*")
    counts = long.groupBy("check", "category").agg(F.count(F.lit(1)).alias("rows"))
    totals = long.groupBy("check").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(totals, "check").select("check", "category", "rows", (F.col("rows") / F.col("_n")).alias("share"))


# ---- statement specs ---------------------------------------------------------------------------------

@dataclass(frozen=True)
class StatementSpec:
    stmt: str
    measures: tuple[str, ...]
    tags: tuple[str, ...]
    rules: tuple
    passes: int
    checks: dict
    max_qtrs: int | None = None
    final: tuple = ()
    details: tuple[str, ...] = ()
    positive: tuple[str, ...] = ()

    @property
    def reads(self) -> list[str]:
        """The statements whose facts it needs: closing cash may stand on the balance sheet."""
        return ["BS", "CF"] if self.stmt == "CF" else [self.stmt]


def _tags(rules) -> list[str]:
    """Every column a rule set reads or writes; the pivot creates one column per name."""
    out = []
    for r in rules:
        for v in r.__dict__.values():
            names = v if isinstance(v, tuple) else (v,)
            out.extend(n for n in names if isinstance(n, str) and not n.startswith("_") and n != r.name)
    return list(dict.fromkeys(out))


BS_RULES = (
    Precedence("BS_Assets", "Assets", ("AssetsNet",)),
    Precedence("BS_Cash", "Cash", ("CashAndCashEquivalentsAtCarryingValue", "CashAndDueFromBanks")),
    Precedence("BS_HolderEquity", "HolderEquity", (
        "StockholdersEquityIncludingPortionAttributableToNoncontrollingInterest", "StockholdersEquity", "PartnersCapital")),
    Precedence("BS_RetainedEarnings", "RetainedEarnings", ("RetainedEarningsAccumulatedDeficit",)),
    Precedence("BS_AdditionalPaidInCapital", "AdditionalPaidInCapital", ("AdditionalPaidInCapitalCommonStock",)),
    Precedence("BS_TreasuryStockValue", "TreasuryStockValue", ("TreasuryStockCommonValue",)),
    Precedence("BS_TemporaryEquity", "TemporaryEquity", ("TemporaryEquityCarryingAmountAttributableToParent", "TemporaryEquityCarryingAmountIncludingPortionAttributableToNoncontrollingInterests")),
    Precedence("BS_RedeemableEquity", "RedeemableEquity", ("RedeemableNoncontrollingInterestEquityCarryingAmount",)),
    Precedence("BS_LiabilitiesAndEquity", "LiabilitiesAndEquity", ("LiabilitiesAndStockholdersEquity",)),
    SumFill("BS_EquitySum", "Equity", ("HolderEquity", "TemporaryEquity", "RedeemableEquity")),
    Swap("BS_SwapAssetsNoncurrent", "Assets", "AssetsNoncurrent"),
    Identity("BS_TotalsIdentity", "Assets", "LiabilitiesAndEquity", "_zero"),
    Identity("BS_AssetSplit", "Assets", "AssetsCurrent", "AssetsNoncurrent"),
    Identity("BS_LiabilitySplit", "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"),
    Identity("BS_LiabilitiesEquity", "LiabilitiesAndEquity", "Liabilities", "Equity"),
)
# Fallbacks and defaults, only for what no identity could derive.
BS_FINAL = (
    Precedence("BS_LongTermDebtFallback", "LiabilitiesNoncurrent", ("LongTermDebtNoncurrent",)),
    Identity("BS_LiabilitySplitFinal", "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"),
    Defaults("BS_AssetDefaults", "Assets", "AssetsCurrent", "AssetsNoncurrent"),
    Defaults("BS_LiabilityDefaults", "Liabilities", "LiabilitiesCurrent", "LiabilitiesNoncurrent"),
    Zero("BS_ZeroDefaults", ("TreasuryStockValue", "TemporaryEquity", "RedeemableEquity")),
)

BS_CHECKS = {
    "current_split": ("Assets", [("AssetsCurrent", 1), ("AssetsNoncurrent", 1)]),
    "liability_split": ("Liabilities", [("LiabilitiesCurrent", 1), ("LiabilitiesNoncurrent", 1)]),
    "balance": ("LiabilitiesAndEquity", [("Liabilities", 1), ("Equity", 1)]),
    "totals": ("Assets", [("LiabilitiesAndEquity", 1)]),
}

IS_RULES = (
    FirstOf("IS_Revenues", "Revenues", tuple(t for t in comparable.REVENUE_TAGS if t not in ("Revenues", "GrossProfit")), comparable.revenue_sources),
    FirstOf("IS_CostOfRevenue", "CostOfRevenue", tuple(comparable.COST_TREE_TAGS[1:]), comparable.cost_sources),
    Precedence("IS_PretaxIncomeLoss", "PretaxIncomeLoss", (
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
        "IncomeLossFromContinuingOperationsBeforeIncomeTaxesMinorityInterestAndIncomeLossFromEquityMethodInvestments")),
    SumFill("IS_IncomeTaxExpense", "IncomeTaxExpense", ("IncomeTaxExpenseBenefit", "DeferredIncomeTaxExpenseBenefit")),
    Precedence("IS_ContinuingIncomeLoss", "ContinuingIncomeLoss", (
        "IncomeLossFromContinuingOperations",
        "IncomeLossFromContinuingOperationsIncludingPortionAttributableToNoncontrollingInterest")),
    Precedence("IS_DiscontinuedIncomeLoss", "DiscontinuedIncomeLoss", (
        "IncomeLossFromDiscontinuedOperationsNetOfTax", "IncomeLossFromDiscontinuedOperationsNetOfTaxAttributableToReportingEntity")),
    Precedence("IS_NoncontrollingIncome", "NoncontrollingIncome", ("NetIncomeLossAttributableToNoncontrollingInterest",)),
    Precedence("IS_NetIncomeLoss", "NetIncomeLoss", (
        "NetIncomeLossAvailableToCommonStockholdersBasic", "NetIncomeLossAllocatedToLimitedPartners")),
    # Signs are repaired on reported values, before an identity could hide a wrong one.
    SignRepair("IS_TaxSign", "PretaxIncomeLoss", "IncomeTaxExpense", "ProfitLoss"),
    SignRepair("IS_MinoritySign", "ProfitLoss", "NoncontrollingIncome", "NetIncomeLoss"),
    Identity("IS_GrossProfitIdentity", "Revenues", "GrossProfit", "CostOfRevenue"),
    Identity("IS_OperatingIdentity", "GrossProfit", "OperatingIncomeLoss", "OperatingExpenses"),
    FirstOf("IS_OperatingExpensesParts", "OperatingExpenses", tuple(comparable.EXPENSE_TAGS), comparable.expense_sources),
    Identity("IS_ContinuingIdentity", "PretaxIncomeLoss", "ContinuingIncomeLoss", "IncomeTaxExpense"),
    Identity("IS_ProfitIdentity", "ProfitLoss", "ContinuingIncomeLoss", "DiscontinuedIncomeLoss"),
    Identity("IS_NetIncomeIdentity", "ProfitLoss", "NetIncomeLoss", "NoncontrollingIncome"),
)
# What is still open: no cost means that gross profit is revenue; results carry over between the lower lines.
IS_FINAL = (
    Precedence("IS_GrossFromInvestments", "GrossProfit", ("GrossInvestmentIncomeOperating", "InterestAndDividendIncomeOperating")),
    Precedence("IS_RevenuesFromGross", "Revenues", ("GrossProfit",)),
    Precedence("IS_GrossFromRevenues", "GrossProfit", ("Revenues",)),
    Identity("IS_GrossProfitFinal", "Revenues", "GrossProfit", "CostOfRevenue"),
    Identity("IS_OperatingFinal", "GrossProfit", "OperatingIncomeLoss", "OperatingExpenses"),
    Precedence("IS_ProfitFromNetIncome", "ProfitLoss", ("NetIncomeLoss",)),
    Precedence("IS_ContinuingFromProfit", "ContinuingIncomeLoss", ("ProfitLoss", "PretaxIncomeLoss")),
    Precedence("IS_PretaxFromContinuing", "PretaxIncomeLoss", ("ContinuingIncomeLoss",)),
    Identity("IS_ContinuingFinal", "PretaxIncomeLoss", "ContinuingIncomeLoss", "IncomeTaxExpense"),
    SumFill("IS_ProfitFinal", "ProfitLoss", ("ContinuingIncomeLoss", "DiscontinuedIncomeLoss")),
    Zero("IS_DiscontinuedDefault", ("DiscontinuedIncomeLoss",)),
    Precedence("IS_NetIncomeFromProfit", "NetIncomeLoss", (
        "ProfitLoss", "OtherComprehensiveIncomeLossNetOfTax", "ComprehensiveIncomeNetOfTax", "IncomeLossAttributableToParent")),
    Identity("IS_NetIncomeFinal", "ProfitLoss", "NetIncomeLoss", "NoncontrollingIncome"),
)

IS_CHECKS = {
    "gross_profit": ("GrossProfit", [("Revenues", 1), ("CostOfRevenue", -1)]),
    "operating_income": ("OperatingIncomeLoss", [("GrossProfit", 1), ("OperatingExpenses", -1)]),
    "continuing_income": ("ContinuingIncomeLoss", [("PretaxIncomeLoss", 1), ("IncomeTaxExpense", -1)]),
    "profit": ("ProfitLoss", [("ContinuingIncomeLoss", 1), ("DiscontinuedIncomeLoss", 1)]),
    "net_income": ("NetIncomeLoss", [("ProfitLoss", 1), ("NoncontrollingIncome", -1)]),
}

_ACTS = tuple(comparable.ACTIVITIES)
_FLOWS_BY_ACTIVITY = tuple(n for x in _ACTS for n in (f"NetCash{x}", f"NetCash{x}Cont", f"Cash{x}Disc"))

CF_RULES = tuple(
    Precedence(f"CF_{target}", target, tuple(comparable.ACTIVITY_TAGS[x][kind]))
    for x in _ACTS for target, kind in ((f"NetCash{x}", "total"), (f"NetCash{x}Cont", "continuing"), (f"Cash{x}Disc", "discontinued"))
) + (
    FirstOf("CF_ExchangeRateEffect", "ExchangeRateEffect", tuple(comparable.RATE_EFFECT_TAGS), comparable.rate_effect_sources),
    Precedence("CF_CashPeriodChange", "CashPeriodChange", tuple(comparable.CASH_CHANGE_TAGS)),
) + tuple(
    r for x in _ACTS for r in (
        ContinuingMixup(f"CF_{x}ContinuingMixup", f"NetCash{x}", f"NetCash{x}Cont", f"Cash{x}Disc"),
        Identity(f"CF_{x}Identity", f"NetCash{x}", f"NetCash{x}Cont", f"Cash{x}Disc"),
        Defaults(f"CF_{x}Defaults", f"NetCash{x}", f"NetCash{x}Cont", f"Cash{x}Disc"),
    )
) + (
    SumFill("CF_ChangeFromActivities", "CashPeriodChange", ("NetCashOperating", "NetCashFinancing", "NetCashInvesting", "ExchangeRateEffect")),
)
# Activities that are not reported did not take place.
CF_FINAL = (Zero("CF_NotReported", (*_FLOWS_BY_ACTIVITY, "ExchangeRateEffect")),)

# The detail items of the cash-flow statement: operating, investing, financing.
CF_ITEMS = (
    "DepreciationDepletionAndAmortization", "DeferredIncomeTaxExpenseBenefit", "ShareBasedCompensation",
    "IncreaseDecreaseInAccountsPayable", "IncreaseDecreaseInAccruedLiabilities", "InterestPaidNet", "IncomeTaxesPaidNet",
    "PaymentsToAcquirePropertyPlantAndEquipment", "ProceedsFromSaleOfPropertyPlantAndEquipment", "PaymentsToAcquireInvestments",
    "ProceedsFromSaleOfInvestments", "PaymentsToAcquireBusinessesNetOfCashAcquired",
    "ProceedsFromDivestitureOfBusinessesNetOfCashDivested", "PaymentsToAcquireIntangibleAssets", "ProceedsFromSaleOfIntangibleAssets",
    "ProceedsFromIssuanceOfCommonStock", "ProceedsFromStockOptionsExercised", "PaymentsForRepurchaseOfCommonStock",
    "ProceedsFromIssuanceOfDebt", "RepaymentsOfDebt", "PaymentsOfDividends",
)
CF_DETAILS = (*CF_ITEMS, fops.CLOSING_CASH_ITEM)
CF_ITEM_SUMS = (
    SumFill("CF_DepreciationParts", "DepreciationAndAmortization", (
        "Depreciation", "AmortizationOfIntangibleAssets", "AmortizationOfDeferredCharges", "AmortizationOfFinancingCosts")),
    SumFill("CF_DepreciationDepletion", "DepreciationDepletionAndAmortization", ("Depletion", "DepreciationAndAmortization")),
    SumFill("CF_InvestmentSales", "ProceedsFromSaleOfInvestments", (
        "ProceedsFromSaleOfAvailableForSaleSecurities", "ProceedsFromSaleOfTradingSecurities", "ProceedsFromSaleOfEquitySecurities",
        "ProceedsFromSaleOfDebtSecurities", "ProceedsFromSaleAndMaturityOfOtherInvestments",
        "ProceedsFromMaturitiesPrepaymentsAndCallsOfAvailableForSaleSecurities", "ProceedsFromSaleOfInvestmentsInAffiliates",
        "ProceedsFromSaleOfHeldToMaturitySecurities")),
    SumFill("CF_Dividends", "PaymentsOfDividends", (
        "PaymentsOfDividendsCommonStock", "PaymentsOfDividendsPreferredStockAndPreferenceStock", "PaymentsOfDividendsMinorityInterest")),
)
# Landed statements often report long-term debt only; it stands in for all debt.
CF_DEBT = (
    Precedence("CF_DebtIssued", "ProceedsFromIssuanceOfDebt", ("ProceedsFromIssuanceOfLongTermDebt",)),
    Precedence("CF_DebtRepaid", "RepaymentsOfDebt", ("RepaymentsOfLongTermDebt",)),
)


def signed_flow(tag: Column, value: Column) -> Column:
    """Proceeds and write-downs positive, payments negative, everything else as reported."""
    return F.when(tag.rlike("^(Proceeds|Depreciation|Depletion|Amortization)"), F.abs(value)).when(
        tag.rlike("^(Payments|Repayments)"), -F.abs(value)).otherwise(value)


def cash_flow_details(num: DataFrame) -> DataFrame:
    """The detail items per (adsh, ddate, qtrs) from the parent's USD facts, with consistent signs.

    A repeated tag counts once, with its smallest value. Three items are the
    sum of their parts where they are missing; others stay null.
    """
    tags = _tags(CF_ITEM_SUMS + tuple(Zero("_", (c,)) for c in CF_ITEMS))
    facts = fops.parent_usd(num).where(F.col("qtrs").between(1, 4) & F.col("value").isNotNull() & F.col("tag").isin(tags))
    wide = facts.groupBy("adsh", "ddate", "qtrs").agg(*[
        signed_flow(F.lit(t), F.min(F.when(F.col("tag") == t, F.col("value")))).alias(t) for t in tags])
    filled = apply_rules(wide, list(CF_ITEM_SUMS)).select("adsh", "ddate", "qtrs", *CF_ITEMS)
    return filled.where(F.coalesce(*CF_ITEMS).isNotNull())


CF_CHECKS = {
    "operating": ("NetCashOperating", [("NetCashOperatingCont", 1), ("CashOperatingDisc", 1)]),
    "financing": ("NetCashFinancing", [("NetCashFinancingCont", 1), ("CashFinancingDisc", 1)]),
    "investing": ("NetCashInvesting", [("NetCashInvestingCont", 1), ("CashInvestingDisc", 1)]),
    "period_change": ("CashPeriodChange", [("NetCashOperating", 1), ("NetCashFinancing", 1), ("NetCashInvesting", 1), ("ExchangeRateEffect", 1)]),
    "closing_cash": (fops.CLOSING_CASH_ITEM, []),
}

SPECS = {
    "BS": StatementSpec("BS", tuple(BALANCE_MEASURES), tuple(_tags(BS_RULES + BS_FINAL)), BS_RULES, 2, BS_CHECKS, final=BS_FINAL),
    "IS": StatementSpec("IS", tuple(INCOME_MEASURES), tuple(_tags(IS_RULES + IS_FINAL)), IS_RULES, 2, IS_CHECKS, final=IS_FINAL,
                        positive=(*comparable.COST_TREE_TAGS, *comparable.EXPENSE_TAGS, "OperatingExpenses")),
    "CF": StatementSpec("CF", tuple(CASHFLOW_MEASURES), tuple(_tags(CF_RULES + CF_ITEM_SUMS + CF_DEBT)), CF_RULES + CF_ITEM_SUMS + CF_DEBT, 1,
                        CF_CHECKS, max_qtrs=4, final=CF_FINAL, details=CF_DETAILS),
}


def standardize(facts: DataFrame, sub: DataFrame, spec: StatementSpec) -> DataFrame:
    """Standard measures per filing and period length for one statement, with the rule log and validation."""
    tags = list(dict.fromkeys(list(spec.tags) + list(spec.details)))
    f = facts.where(F.col("stmt") == spec.stmt)
    if spec.stmt == "BS":
        f = f.where(F.col("qtrs") == 0)
    f = pick_facts(f, tags, spec.max_qtrs)
    if spec.positive:
        f = f.withColumn("value", F.when(F.col("tag").isin(list(spec.positive)), F.abs("value")).otherwise(F.col("value")))
    if spec.stmt == "CF":
        f = f.where(F.col("qtrs") > 0).withColumn("value", signed_flow(F.col("tag"), F.col("value")))
        # Closing cash is a point-in-time fact (qtrs 0) presented on the balance sheet or cash flow.
        order = F.array_position(F.array(*map(F.lit, comparable.CLOSING_CASH_TAGS)), F.col("tag"))
        cash = pick_facts(facts.where((F.col("qtrs") == 0) & F.col("value").isNotNull()), comparable.CLOSING_CASH_TAGS)
        cash = cash.groupBy("adsh", "ddate").agg(F.min(F.struct(order.alias("order"), "report", "value")).alias("b")).select(
            "adsh", "ddate", "b.report", "b.value")
        lengths = f.where(F.col("tag").startswith(fops.FLOW_TOTAL_PREFIX) & (F.col("qtrs") > 0)).select("adsh", "ddate", "qtrs").distinct()
        spread = cash.join(lengths, ["adsh", "ddate"]).withColumn("tag", F.lit(fops.CLOSING_CASH_ITEM))
        f = f.unionByName(spread.select(*f.columns))
    wide = pivot_statement(f, tags)
    helpers = {m: F.lit(None).cast("double") for m in spec.measures}
    helpers["_zero"] = F.lit(0.0)
    wide = wide.withColumns({k: v for k, v in helpers.items() if k not in wide.columns})
    ruled = apply_rules(apply_rules(wide, list(spec.rules), spec.passes), list(spec.final))
    out = validate(present(ruled, sub), spec.checks)
    details = [d for d in spec.details]
    meta = ["adsh", "cik", "name", "form", "fye", "fy", "fp", "date", "filed", "report", "ddate", "qtrs"]
    return out.select(*meta, *spec.measures, *details, "rules", *[f"val_{c}" for c in spec.checks])
