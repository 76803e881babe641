"""The standard set of company-data feeds, ready to register. Their schemas come from their seed tables."""

from __future__ import annotations

from feedweir.registry import COMPANY_TABLE, ForeignKey, TableSpec

# One feed per line, in load order (parents first): feed name, feed group (its schedule) and key columns.
_FEEDS = """
    Industrymaster_Ex1     eod             ind_code
    Housemaster            eod             house_code
    Stockexchangemaster    eod             stk_id
    Registrarmaster        eod             registrarno
    Shp_catmaster_2        eod             shp_catid
    Company_master         company_master  fincode
    Companyaddress         eod             fincode
    Board                  eod             fincode yrc serialno dirtype_id
    Registrardata          eod             fincode registrarno
    Finance_bs             eod             fincode year_end type
    Finance_cons_bs        eod             fincode year_end type
    Finance_pl             eod             fincode year_end type
    Finance_cons_pl        eod             fincode year_end type
    Finance_cf             eod             fincode year_end type
    Finance_cons_cf        eod             fincode year_end type
    Finance_fr             eod             fincode year_end type
    Finance_cons_fr        eod             fincode year_end type
    Resultsf_IND_Ex1       results         fincode result_type date_end
    Resultsf_IND_Cons_Ex1  results         fincode result_type date_end
    company_equity         eod             fincode
    company_equity_cons    eod             fincode
    Complistings           eod             fincode stk_id
    Shpsummary             eod             fincode date_end
    Shp_details            eod             fincode date_end srno
    Monthlyprice           eod             fincode month year
    Nse_Monthprice         eod             fincode month year
"""

# Key columns that are foreign keys to the given parent table when they appear in any other table.
_PARENT_TABLE_BY_COLUMN = {
    "fincode": COMPANY_TABLE,
    "stk_id": "stockexchangemaster",
    "registrarno": "registrarmaster",
}

# Source field names mapped to column names. The misspelling comes from the source.
_BALANCE_SHEET_ALIASES = {
    "outstanding_forward_exchange_contract": "outstanding_forward_exchange_contra"
}
_RESULTS_ALIASES = {
    "interest coverage ratio": "interest_coverage_ratio",
    "inventory turnover ratio": "inventory_turnover_ratio",
    "dividend per share": "dividend_per_share",
    "deebtor turnover ratio": "debtor_turnover_ratio",
    "debtor turnover ratio": "debtor_turnover_ratio",
    "debt/equity ratio": "debt_equity_ratio",
    "dividend payout ratio": "dividend_payout_ratio",
    "return on capital employed": "return_on_capital_employed",
}
_ALIASES = {
    "Finance_bs": _BALANCE_SHEET_ALIASES,
    "Finance_cons_bs": _BALANCE_SHEET_ALIASES,
    "Resultsf_IND_Ex1": _RESULTS_ALIASES,
    "Resultsf_IND_Cons_Ex1": _RESULTS_ALIASES,
}


def _parse_feed_spec(load_rank: int, line: str) -> TableSpec:
    name, feed_group, *key_columns = line.split()
    foreign_keys = (
        ForeignKey(column, _PARENT_TABLE_BY_COLUMN[column])
        for column in key_columns
        if column in _PARENT_TABLE_BY_COLUMN
    )
    return TableSpec(
        feed_name=name,
        key=tuple(key_columns),
        foreign_keys=tuple(fk for fk in foreign_keys if fk.parent != name.lower()),
        aliases=_ALIASES.get(name, {}),
        load_rank=load_rank,
        feed_group=feed_group,
    )


COMPANY_FEEDS = tuple(
    _parse_feed_spec(load_rank, line)
    for load_rank, line in enumerate(_FEEDS.strip().splitlines(), 1)
)
