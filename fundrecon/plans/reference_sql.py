"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``*_SQL`` constant is a complete query over the input tables registered
as views under their own names.  They are written independently of the
Spark plans (the file-load decision, for instance, is a recursive walk over
files in arrival order) so that tests can compare the two.
"""

from __future__ import annotations

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(col: str) -> str:
    return (f"case when regexp_full_match(trim({col}), '{NUMBER}') "
            f"then cast(trim({col}) as double) end")


def _txt(col: str) -> str:
    return f"nullif({col}, '')"


SCANNED_LINES_CTE = f"""
scanned as (
  select file_path, line_no, {_txt('financial_type')} as asset_class, {_txt('symbol')} as symbol,
         {_txt('security_name')} as security_name, {_txt('security_id')} as security_id,
         {_num('price')} as price, {_num('quantity')} as quantity,
         {_num('realised_pl')} as realised_pl, {_num('market_value')} as market_value
  from holding_lines)"""

CLASSIFIED_FILES_CTE = r"""
named as (
  select file_path, landed_at, modified_at,
         url_decode(string_split(file_path, '/')[-1]) as decoded_name,
         regexp_replace(
           replace(replace(replace(replace(replace(
             url_decode(split_part(string_split(file_path, '/')[-1], '.', 1)),
             'Fund', ''), 'mend-report', ''), 'Report-of-', ''), 'rpt-', ''), 'TT_monthly_', ''),
           '^\s+|\s+$', '', 'g') as candidate
  from landing_files),
attributed as (
  select n.*, r.fund, r.date_token, r.date_layout
  from named n left join fund_layouts r on r.fund = n.candidate and r.fund <> 'Unknown'),
tokenised as (
  select *, case when fund is not null and date_layout is not null and date_token is not null
                 then len(regexp_extract_all(decoded_name, date_token)) end as matches,
            case when fund is not null and date_layout is not null and date_token is not null
                 then regexp_extract_all(decoded_name, date_token)[1] end as token
  from attributed),
dated as (
  select *, case when matches = 1
                  and translate(token, '0123456789', '##########') = translate(date_layout, 'yMd', '###')
                  and strpos(date_layout, 'yyyy') > 0 and strpos(date_layout, 'MM') > 0
                  and strpos(date_layout, 'dd') > 0
             then try(make_date(cast(substr(token, strpos(date_layout, 'yyyy'), 4) as int),
                                cast(substr(token, strpos(date_layout, 'MM'), 2) as int),
                                cast(substr(token, strpos(date_layout, 'dd'), 2) as int))) end as report_date
  from tokenised),
classified as (
  select file_path, landed_at, modified_at, candidate, fund, date_token, date_layout,
         cast(matches as int) as matches, report_date,
         cast(epoch(report_date) as bigint) as report_epoch,
         cast(year(report_date) as int) as year, cast(month(report_date) as int) as month,
         case when fund is null then 'unknown_fund'
              when date_layout is null or date_token is null then 'no_layout'
              when matches = 0 then 'no_date'
              when matches >= 2 then 'ambiguous_date'
              when report_date is null then 'invalid_date'
              else 'ok' end as status
  from dated)"""

LOAD_DECISION_CTE = """
ok_lines as (
  select s.file_path, s.symbol, c.fund, c.year, c.month
  from scanned s join classified c using (file_path) where c.status = 'ok'),
dup_in_file as (
  select distinct file_path from ok_lines where symbol is not null
  group by file_path, symbol having count(*) > 1),
dup_in_store as (
  select distinct o.file_path from ok_lines o join stored_positions p
    on p.fund = o.fund and p.year = o.year and p.month = o.month and p.symbol = o.symbol),
candidates as (
  select file_path, fund, year, month,
         row_number() over (partition by fund, year, month order by landed_at, file_path) as rn
  from classified
  where status = 'ok' and file_path not in (select file_path from dup_in_file)
    and file_path not in (select file_path from dup_in_store)),
candidate_keys as (
  select distinct o.fund, o.year, o.month, o.symbol, c.rn
  from ok_lines o join candidates c using (file_path) where o.symbol is not null),
walk(fund, year, month, rn, loaded) as (
  select fund, year, month, 0, []::bigint[] from (select distinct fund, year, month from candidates)
  union all
  select w.fund, w.year, w.month, w.rn + 1,
         case when exists (
           select 1 from candidate_keys a join candidate_keys b
             on a.fund = b.fund and a.year = b.year and a.month = b.month and a.symbol = b.symbol
           where a.fund = w.fund and a.year = w.year and a.month = w.month and a.rn = w.rn + 1
             and list_contains(w.loaded, b.rn))
         then w.loaded else list_append(w.loaded, w.rn + 1) end
  from walk w
  where w.rn < (select max(rn) from candidates c
                where c.fund = w.fund and c.year = w.year and c.month = w.month)),
final_walk as (
  select fund, year, month, arg_max(loaded, rn) as loaded from walk group by fund, year, month),
loaded_files as (
  select c.file_path from candidates c join final_walk w using (fund, year, month)
  where list_contains(w.loaded, c.rn)),
outcomes as (
  select c.file_path,
         case when c.status <> 'ok' then c.status
              when c.file_path in (select file_path from dup_in_file) then 'duplicate_in_file'
              when c.file_path in (select file_path from dup_in_store) then 'duplicate_in_store'
              when c.file_path in (select file_path from loaded_files) then 'loaded'
              else 'duplicate_of_file' end as outcome
  from classified c),
ingested as (
  select s.file_path as source_file, s.line_no, s.asset_class, s.symbol, s.security_name,
         s.security_id, s.price, s.quantity, s.realised_pl, s.market_value, c.fund, c.report_date,
         c.report_epoch, c.year, c.month
  from scanned s join classified c using (file_path)
  where s.file_path in (select file_path from loaded_files)),
positions as (
  select asset_class, symbol, security_name, security_id, price, quantity, realised_pl,
         market_value, fund, report_epoch, year, month from stored_positions
  union all
  select asset_class, symbol, security_name, security_id, price, quantity, realised_pl,
         market_value, fund, report_epoch, year, month from ingested),
keyed_positions as (
  select *, case when asset_class = 'Equities' then symbol else security_id end as instrument_id
  from positions)"""

PRICES_CTE = r"""
unified as (
  select case when regexp_full_match(tick_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              then try(make_date(cast(split_part(tick_date, '-', 1) as int),
                                 cast(split_part(tick_date, '-', 2) as int),
                                 cast(split_part(tick_date, '-', 3) as int))) end as price_date,
         isin as instrument_id, price, 'Government Bonds' as asset_class
  from bond_ticks
  union all
  select case when regexp_full_match(tick_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              then try(make_date(cast(split_part(tick_date, '/', 3) as int),
                                 cast(split_part(tick_date, '/', 1) as int),
                                 cast(split_part(tick_date, '/', 2) as int))) end,
         symbol, price, 'Equities'
  from equity_ticks),
valid_ticks as (
  select *, cast(year(price_date) as int) as year, cast(month(price_date) as int) as month
  from unified where price_date is not null),
days as (
  select instrument_id, year, month, price_date, max(price) as price
  from valid_ticks group by all),
monthly as (
  select instrument_id, year, month, arg_min_null(price, price_date) as bom_price,
         arg_max_null(price, price_date) as eom_price, max(price_date) as eom_date
  from days group by all),
priced as (
  select p.fund, p.year, p.month, p.asset_class, p.instrument_id, p.price, p.quantity,
         p.realised_pl, m.bom_price, m.eom_price, m.eom_date
  from keyed_positions p join monthly m using (instrument_id, year, month)),
valuation as (
  select year, month, fund, sum(bom_price * quantity) as mv_start,
         sum(eom_price * quantity) as mv_end, sum(realised_pl) as realised_pl
  from priced group by all),
returns as (
  select year, month, fund,
         case when mv_start <> 0 then (mv_end - mv_start + realised_pl) / mv_start end as rate_of_return
  from valuation)"""


def _with(*ctes: str) -> str:
    return "with recursive " + ",".join(ctes) + "\n"


FILES = _with(CLASSIFIED_FILES_CTE)
STORE = _with(SCANNED_LINES_CTE, CLASSIFIED_FILES_CTE, LOAD_DECISION_CTE)
PRICES_ONLY = _with(PRICES_CTE.split("priced as (")[0].rstrip().rstrip(","))
ALL = _with(SCANNED_LINES_CTE, CLASSIFIED_FILES_CTE, LOAD_DECISION_CTE, PRICES_CTE)

ATTRIBUTE_FUND_SQL = FILES + "select file_path, candidate, fund from classified"
ATTRIBUTE_REPORT_DATE_SQL = FILES + (
    "select file_path, fund, matches, report_date, report_epoch from classified where fund is not null")
VALIDATE_FILES_SQL = FILES + "select file_path, fund, report_date, status from classified"
REPORTING_PERIOD_SQL = FILES + (
    "select file_path, report_date, year, month from classified where status = 'ok'")
SCAN_POSITION_FILES_SQL = _with(SCANNED_LINES_CTE) + "select * from scanned"
INGEST_POSITION_FILES_SQL = STORE + "select * from ingested"
APPEND_POSITIONS_SQL = STORE + "select * from positions"
INGESTION_OUTCOMES_SQL = STORE + "select * from outcomes"
MONTHLY_PRICES_SQL = PRICES_ONLY + (
    "select instrument_id, year, month, bom_price, eom_price from monthly")
PRICE_BREAKS_SQL = ALL + (
    "select fund, asset_class, instrument_id, year, month, price - eom_price as price_break from priced")
PRICED_POSITIONS_SQL = ALL + (
    "select fund, year, month, asset_class, instrument_id, price, quantity, realised_pl, bom_price,"
    " eom_price from priced")
FUND_VALUATION_SQL = ALL + "select * from valuation"
FUND_RETURNS_SQL = ALL + "select * from returns"
BEST_FUND_PER_MONTH_SQL = ALL + (
    "select year, month, fund, rate_of_return from ("
    " select *, rank() over (partition by year, month order by rate_of_return desc nulls last) r"
    " from returns) where r = 1")

# -- files and lines --------------------------------------------------------
REGISTRY_FUNDS_WITHOUT_FILES_SQL = FILES + """
select r.fund, coalesce(c.n_files, 0) as n_files, coalesce(c.n_ok, 0) as n_ok,
       r.date_layout is not null as has_layout
from fund_layouts r left join (
  select fund, count(*) as n_files, count(*) filter (where status = 'ok') as n_ok
  from classified where fund is not null group by fund) c using (fund)"""
SOURCE_FILE_LINEAGE_SQL = """
select file_path as source_file, string_split(file_path, '/')[-1] as file_name, line_no,
       nullif(symbol, '') as symbol from holding_lines"""
INVALID_POSITION_LINES_SQL = f"""
select file_path, line_no, bad_fields from (
  select file_path, line_no, list_filter([
    case when nullif(financial_type, '') is null then 'financial_type' end,
    case when ({_num('price')}) is null then 'price' end,
    case when ({_num('quantity')}) is null then 'quantity' end,
    case when ({_num('realised_pl')}) is null then 'realised_pl' end,
    case when ({_num('market_value')}) is null then 'market_value' end], lambda x: x is not null) as bad_fields
  from holding_lines) where len(bad_fields) > 0"""
DUPLICATE_POSITIONS_SQL = STORE + """
select fund, year, month, symbol, count(*) as n_rows, count(distinct file_path) as n_files,
       bool_or(stored) as in_store
from (select fund, year, month, symbol, file_path, false as stored from ok_lines
      union all select fund, year, month, symbol, null, true from stored_positions)
where symbol is not null group by all having count(*) > 1"""

# -- prices -----------------------------------------------------------------
NORMALIZE_BOND_FEED_SQL = PRICES_ONLY + (
    "select price_date, instrument_id, price, asset_class from unified where asset_class = 'Government Bonds'")
NORMALIZE_EQUITY_FEED_SQL = PRICES_ONLY + (
    "select price_date, instrument_id, price, asset_class from unified where asset_class = 'Equities'")
UNIFIED_PRICES_SQL = PRICES_ONLY + "select price_date, instrument_id, price, asset_class from unified"
PRICE_CALENDAR_SQL = PRICES_ONLY + """
select case when asset_class = 'Government Bonds' then 'Government Bond' else asset_class end as asset_class,
       instrument_id, price, cast(epoch(price_date) as bigint) as price_epoch,
       cast(day(price_date) as int) as day, cast(month(price_date) as int) as month,
       cast(year(price_date) as int) as year from unified"""
LATEST_PRICE_IN_MONTH_SQL = PRICES_ONLY + """
select v.instrument_id, v.asset_class, v.price_date, v.price
from valid_ticks v join monthly m on m.instrument_id = v.instrument_id and m.year = v.year
  and m.month = v.month and m.eom_date = v.price_date"""
PRICE_FEED_DATE_ERRORS_SQL = PRICES_ONLY + """
select feed, tick_date, instrument_id, price, count(*) as n_rows from (
  select 'bond' as feed, b.tick_date, b.isin as instrument_id, b.price from bond_ticks b
  where not coalesce(regexp_full_match(b.tick_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    and try(make_date(cast(split_part(b.tick_date, '-', 1) as int), cast(split_part(b.tick_date, '-', 2) as int),
                      cast(split_part(b.tick_date, '-', 3) as int))) is not null, false)
  union all
  select 'equity', e.tick_date, e.symbol, e.price from equity_ticks e
  where not coalesce(regexp_full_match(e.tick_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    and try(make_date(cast(split_part(e.tick_date, '/', 3) as int), cast(split_part(e.tick_date, '/', 1) as int),
                      cast(split_part(e.tick_date, '/', 2) as int))) is not null, false))
group by all"""
DUPLICATE_TICKS_SQL = PRICES_ONLY + """
select instrument_id, price_date, count(*) as n_rows, count(distinct price) as n_prices,
       min(price) as min_price, max(price) as max_price, count(distinct price) > 1 as conflicting
from valid_ticks group by instrument_id, price_date having count(*) >= 2"""
EOM_PRICE_STALENESS_SQL = PRICES_ONLY + """
select instrument_id, year, month, eom_date, weekdays_short from (
  select instrument_id, year, month, eom_date,
         cast((select count(*) from range(1, 32) r(i)
               where eom_date + cast(r.i as int) <= last_day(eom_date)
                 and isodow(eom_date + cast(r.i as int)) <= 5) as int) as weekdays_short
  from monthly) where weekdays_short > 0"""
INSTRUMENT_MONTHLY_RETURNS_SQL = PRICES_ONLY + """
select m.instrument_id, m.year, m.month,
       case when m.bom_price <> 0 then m.eom_price / m.bom_price - 1 end as within_month,
       case when p.eom_price <> 0 then m.eom_price / p.eom_price - 1 end as month_over_month
from monthly m left join monthly p on p.instrument_id = m.instrument_id
  and p.year * 12 + p.month = m.year * 12 + m.month - 1"""

# -- positions against prices -------------------------------------------------
INSTRUMENT_KEY_SQL = STORE + (
    "select fund, year, month, asset_class, symbol, security_id, instrument_id from keyed_positions")
UNPRICED_POSITIONS_SQL = ALL + """
select p.fund, p.year, p.month, p.asset_class, p.instrument_id, p.realised_pl, p.market_value,
       case when p.instrument_id is null then 'no_identifier' else 'no_price' end as reason
from keyed_positions p left join monthly m using (instrument_id, year, month)
where m.instrument_id is null"""
PRICE_COVERAGE_BY_MONTH_SQL = ALL + """
select p.year, p.month, count(*) as n_positions, count(p.instrument_id) as n_with_id,
       count(m.instrument_id) as n_priced, count(m.instrument_id) / count(*) as coverage
from keyed_positions p left join monthly m using (instrument_id, year, month) group by all"""
BREAK_DETAILS_SQL = ALL + """
select fund, asset_class, instrument_id, year, month, eom_date, price as fund_price, eom_price,
       price - eom_price as price_break from priced"""
BREAK_SUMMARY_BY_FUND_MONTH_SQL = ALL + """
select fund, year, month, count(*) as n_positions, count(*) filter (where b is null) as n_null,
       count(*) filter (where b = 0) as n_zero, count(*) filter (where b <> 0) as n_breaks,
       sum(abs(b)) as sum_abs_break, max(abs(b)) as max_abs_break
from (select fund, year, month, price - eom_price as b from priced) group by all"""
LARGEST_BREAKS_PER_MONTH_SQL = ALL + """
select year, month, cast(rank as int) as rank, fund, asset_class, instrument_id, price_break from (
  select *, rank() over (partition by year, month order by abs(price_break) desc) as rank from (
    select fund, asset_class, instrument_id, year, month, price - eom_price as price_break
    from priced where price - eom_price is not null)) where rank <= 10"""
CROSS_FUND_PRICE_DISPERSION_SQL = ALL + """
select instrument_id, year, month, count(distinct fund) as n_funds, min(price) as min_price,
       max(price) as max_price, max(price) - min(price) as spread, max(eom_price) as eom_price
from priced where price is not null group by all having count(distinct fund) >= 2"""
MARKET_VALUE_MISMATCH_SQL = STORE + """
select fund, year, month, instrument_id, price, quantity, market_value, price * quantity as expected
from keyed_positions
where price is not null and quantity is not null and market_value is not null
  and abs(market_value - price * quantity) > 0.01 * greatest(1.0, abs(price * quantity))"""

# -- performance and holdings ------------------------------------------------
FUND_RANK_PER_MONTH_SQL = ALL + """
select year, month, fund, rate_of_return,
       cast(rank() over (partition by year, month order by rate_of_return desc nulls last) as int) as rank,
       cast(count(*) over (partition by year, month) as int) as n_funds from returns"""
BEST_FUND_COUNTS_SQL = ALL + """
select r.fund, count(r.rate_of_return) as months_reported, count(b.fund) as months_best,
       case when count(r.rate_of_return) > 0 then count(b.fund) / count(r.rate_of_return) end as best_share
from returns r left join (
  select year, month, fund from (
    select *, rank() over (partition by year, month order by rate_of_return desc nulls last) as k
    from returns) where k = 1 and rate_of_return is not null) b using (year, month, fund)
group by r.fund"""
CUMULATIVE_FUND_RETURN_SQL = ALL + """
select fund, year, month, rate_of_return,
       product(1 + rate_of_return) over (partition by fund order by year, month
                                         rows between unbounded preceding and current row) - 1
         as cumulative_return from returns"""
ROLLING_THREE_MONTH_RETURN_SQL = ALL + """
select r.fund, r.year, r.month,
       (1 + r.rate_of_return) * (1 + a.rate_of_return) * (1 + b.rate_of_return) - 1 as three_month_return
from returns r
left join returns a on a.fund = r.fund and a.year * 12 + a.month = r.year * 12 + r.month - 1
left join returns b on b.fund = r.fund and b.year * 12 + b.month = r.year * 12 + r.month - 2"""
FUND_RETURN_VOLATILITY_SQL = ALL + """
select fund, count(rate_of_return) as n_months, avg(rate_of_return) as mean_return,
       case when count(rate_of_return) >= 2 then stddev_samp(rate_of_return) end as stddev_return,
       min(rate_of_return) as min_return, max(rate_of_return) as max_return from returns group by fund"""
FUND_RETURNS_REPORTED_VALUE_SQL = STORE + """
, m as (select fund, year, month, sum(market_value) as mv_end, sum(realised_pl) as realised_pl
        from positions group by all)
select m.fund, m.year, m.month, p.mv_end as mv_start, m.mv_end, m.realised_pl,
       case when p.mv_end <> 0 then (m.mv_end - p.mv_end + m.realised_pl) / p.mv_end end as rate_of_return
from m left join m p on p.fund = m.fund and p.year * 12 + p.month = m.year * 12 + m.month - 1"""
POSITION_CONTRIBUTION_SQL = ALL + """
select p.fund, p.year, p.month, p.instrument_id,
       case when v.mv_start <> 0
            then ((p.eom_price - p.bom_price) * p.quantity + p.realised_pl) / v.mv_start end as contribution
from priced p join valuation v using (fund, year, month)"""
ASSET_CLASS_RETURNS_SQL = ALL + """
select fund, year, month, asset_class, mv_start, mv_end, realised_pl,
       case when mv_start <> 0 then (mv_end - mv_start + realised_pl) / mv_start end as rate_of_return
from (select fund, year, month, asset_class, sum(bom_price * quantity) as mv_start,
             sum(eom_price * quantity) as mv_end, sum(realised_pl) as realised_pl from priced group by all)"""
HOLDINGS_BY_ASSET_CLASS_SQL = STORE + """
select fund, year, month, asset_class, n_positions, market_value,
       case when sum(market_value) over (partition by fund, year, month) <> 0
            then market_value / sum(market_value) over (partition by fund, year, month) end as share
from (select fund, year, month, asset_class, count(*) as n_positions, sum(market_value) as market_value
      from positions group by all)"""
TOP_HOLDINGS_PER_FUND_MONTH_SQL = ALL + """
select fund, year, month, cast(rank as int) as rank, instrument_id, eom_value from (
  select fund, year, month, instrument_id, eom_price * quantity as eom_value,
         rank() over (partition by fund, year, month order by eom_price * quantity desc) as rank
  from priced where eom_price * quantity is not null) where rank <= 10"""
INSTRUMENT_OWNERSHIP_SQL = STORE + """
select instrument_id, year, month, count(distinct fund) as n_funds, count(*) as n_positions,
       sum(quantity) as total_quantity from keyed_positions where instrument_id is not null group by all"""
MISSING_FUND_REPORTS_SQL = STORE + """
, p as (select distinct fund, year * 12 + month - 1 as k from positions),
s as (select fund, min(k) as lo, max(k) as hi from p group by fund)
select s.fund, cast(g.k // 12 as int) as year, cast(g.k % 12 + 1 as int) as month
from s, lateral (select unnest(range(s.lo, s.hi + 1)) as k) g
where not exists (select 1 from p where p.fund = s.fund and p.k = g.k)"""
POSITION_CHANGES_SQL = STORE + """
, held as (select fund, instrument_id, year * 12 + month - 1 as k, sum(quantity) as q
           from keyed_positions where instrument_id is not null group by all),
fm as (select distinct fund, year * 12 + month - 1 as k from positions),
followed as (select a.fund, a.k from fm a join fm b on a.fund = b.fund and b.k = a.k - 1),
pairs as (
  select coalesce(c.fund, p.fund) as fund, coalesce(c.instrument_id, p.instrument_id) as instrument_id,
         coalesce(c.k, p.k + 1) as k, p.q as prev_quantity, c.q as quantity,
         c.fund is not null as now, p.fund is not null as before
  from held c full join held p on p.fund = c.fund and p.instrument_id = c.instrument_id and p.k + 1 = c.k)
select x.fund, x.instrument_id, cast(x.k // 12 as int) as year, cast(x.k % 12 + 1 as int) as month,
       x.prev_quantity, x.quantity,
       (case when x.now then x.quantity else 0 end) - (case when x.before then x.prev_quantity else 0 end)
         as change,
       case when not x.before then 'opened' when not x.now then 'closed'
            when x.quantity = x.prev_quantity then 'unchanged' else 'changed' end as status
from pairs x join followed f on f.fund = x.fund and f.k = x.k"""
