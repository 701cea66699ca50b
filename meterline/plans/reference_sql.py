"""Reference SQL of the billing queries, for DuckDB over the input tables.

Each query is stated independently of the Spark code, in plain SQL over views
named like the input tables, so tests can compare the two. The billing run's
steps are one chain of common table expressions (``BILLING_STEPS``); each
query adds its final SELECT. Parameters are those of the default run config.
"""

from __future__ import annotations

RUN_DATE = "DATE '2025-02-01'"
LATE_CUTOFF = "TIMESTAMPTZ '2025-02-03 00:00:00+00'"

# White space of any kind (Unicode included), and a plain finite number.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_CONTRACT_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _tenant_key(x: str) -> str:
    return f"CAST(TRY_CAST(trunc(TRY_CAST({_trim(x)} AS DECIMAL(38,10))) AS BIGINT) AS VARCHAR)"


def _contract_key(x: str) -> str:
    return f"coalesce(regexp_replace(upper({x}), '{_CONTRACT_WS}+', '', 'g'), '')"


def _number(x: str, dtype: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS {dtype}) END)"


def _meter(x: str) -> str:
    without_commas = f"replace({x}, ',', '')"
    return f"coalesce({_number(without_commas, 'DECIMAL(20,6)')}, 0)"


def _rate(x: str) -> str:
    return f"coalesce({_number(x, 'DECIMAL(16,4)')}, 0)"


def _rate_text(x: str) -> str:
    n = _number(f"replace({x}, ',', '')", "DECIMAL(38,4)")
    return f"(CASE WHEN {x} IS NULL THEN '' WHEN {n} IS NOT NULL THEN CAST({n} AS VARCHAR) ELSE {x} END)"


def _is_price_member(m: str) -> str:
    base = f"regexp_extract({m}, '([^/]*)$', 1)"
    return (f"({m} IS NOT NULL AND (suffix({m}, '.csv') OR suffix({m}, '.xlsx') OR suffix({m}, '.xls')) "
            f"AND NOT starts_with({m}, '__MACOSX/') AND NOT contains({m}, '/__MACOSX/') "
            f"AND NOT starts_with({base}, '._'))")


def _last_pos(name: str) -> str:
    hl = "list_transform(header, lambda h: lower(h))"
    p = f"coalesce(list_position(list_reverse({hl}), '{name}'), 0)"
    return f"(CASE WHEN {p} > 0 THEN len(header) - {p} + 1 END)"


_POSITIONS = {
    "category": _last_pos("category"),
    "sku_name": _last_pos("sku name"),
    "sku_description": _last_pos("sku description"),
    "unit_of_measure": _last_pos("unit of measure"),
    "on_demand_rate": _last_pos("on-demand rate"),
    "disc": _last_pos("disc"),
    "net_rate": _last_pos("net rate"),
    "net_terms": f"coalesce({_last_pos('net terms')}, {_last_pos('terms')}, {_last_pos('term')})",
}
_PRICE_FIELDS = list(_POSITIONS)
_DATES = (f"{RUN_DATE} AS invoice_date, {RUN_DATE} AS revenue_start_date, "
          f"CAST({RUN_DATE} + INTERVAL 30 DAY AS DATE) AS revenue_end_date")
_TERM_COLS = ("stage, term_ord, customer_id, tenant_id, contract_name, contract_key, name, amount_1, "
              "net_payment_terms, event_to_track, integration_item_id, is_recurring, invoice_date, "
              "revenue_start_date, revenue_end_date")

BILLING_STEPS = f"""
WITH
file_choice AS (
  SELECT file_name, count(*) AS rows,
         count_if(contract IS NOT NULL AND contract <> '') AS n_contract,
         count_if(sfdc_ref IS NOT NULL AND sfdc_ref <> '') AS n_sfdc,
         CASE WHEN count_if(contract IS NOT NULL AND contract <> '') > 0 THEN 'contract'
              WHEN count_if(sfdc_ref IS NOT NULL AND sfdc_ref <> '') > 0 THEN 'sfdc_ref'
              ELSE 'contract' END AS contract_column
  FROM usage_readings GROUP BY file_name),
clean_all AS (
  SELECT u.ord, u.file_name, {_tenant_key('u.tenant_id')} AS tenant_id, u.tenant_name,
         lower(u.sku_name) AS sku_key,
         {_contract_key("CASE WHEN f.contract_column = 'sfdc_ref' THEN u.sfdc_ref ELSE u.contract END")} AS contract_key,
         CAST({_meter('u.meter')} AS DECIMAL(20,6)) AS meter
  FROM usage_readings u JOIN file_choice f USING (file_name)),
clean_usage AS (SELECT * FROM clean_all WHERE tenant_id IS NOT NULL),
preagg AS (
  SELECT tenant_id, tenant_name, sku_key, contract_key, CAST(sum(meter) AS DECIMAL(20,6)) AS meter,
         min(ord) AS first_ord, count(*) AS rows
  FROM clean_usage GROUP BY tenant_id, tenant_name, sku_key, contract_key),
claim_values AS (
  SELECT ord, customer_id,
    CASE WHEN tid IS NOT NULL THEN [tid]
         WHEN contains(acct, '+') THEN string_split(acct, '+')
         WHEN acct IS NOT NULL THEN [acct]
         ELSE CAST([] AS VARCHAR[]) END AS vals
  FROM (SELECT ord, customer_id,
          list_filter(custom_fields, lambda f: f.field_name = 'Tenant ID'
                      AND {_trim('f.field_value')} <> '')[1].field_value AS tid,
          list_filter(custom_fields, lambda f: f.field_name = 'Account #' AND f.field_value <> '')[1].field_value AS acct
        FROM customer_records)),
claims AS (
  SELECT {_tenant_key('v')} AS tenant_id, customer_id, ord, pos FROM (
    SELECT ord, customer_id, unnest(vals) AS v, generate_subscripts(vals, 1) - 1 AS pos FROM claim_values)
  WHERE {_tenant_key('v')} IS NOT NULL),
crosswalk AS (
  SELECT tenant_id, first(customer_id ORDER BY ord DESC, pos DESC) AS customer_id,
         first(ord ORDER BY ord, pos) AS first_ord, CAST(first(pos ORDER BY ord, pos) AS INTEGER) AS first_pos
  FROM claims GROUP BY tenant_id),
primary_tenant AS (
  SELECT customer_id, first(tenant_id ORDER BY first_ord DESC, first_pos DESC) AS tenant_id
  FROM crosswalk GROUP BY customer_id),
price_members AS (
  SELECT DISTINCT archive, member FROM price_cells WHERE {_is_price_member('member')}),
tags AS (
  SELECT archive, member,
    {_tenant_key("coalesce(nullif(regexp_extract(base, '^([0-9]+)[_-]', 1), ''), nullif(regexp_extract(base, 'price_by_sku_([0-9]+)_', 1), ''))")} AS tenant_id,
    regexp_extract(base, '((?i:SFDC#[0-9]+)(?:\\+(?i:SFDC#[0-9]+))*)(?: \\([0-9]+\\))?\\.[^./]+$', 1) AS contract_name
  FROM (SELECT *, regexp_extract(member, '([^/]*)$', 1) AS base FROM price_members)),
unreadable AS (
  SELECT DISTINCT archive, member FROM price_cells
  WHERE member IS NOT NULL AND (read_error IS NOT NULL OR suffix(member, '.xls'))),
positioned AS (
  SELECT p.ord, p.archive, p.member, t.tenant_id, t.contract_name, p.cells,
         {", ".join(f"{v} AS pos_{k}" for k, v in _POSITIONS.items())}
  FROM price_cells p JOIN tags t USING (archive, member)
  WHERE p.row_no >= 0 AND t.tenant_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM unreadable x WHERE x.archive = p.archive AND x.member = p.member)),
price_rows AS (
  SELECT ord, archive, member, tenant_id, contract_name,
         {", ".join(f"cells[pos_{k}] AS {k}" for k in _PRICE_FIELDS)}
  FROM positioned WHERE {" AND ".join(f"pos_{k} IS NOT NULL" for k in _PRICE_FIELDS)}),
event_lookup AS (
  SELECT lower(name) AS k, arg_max(id, ord) AS id FROM event_types
  WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL AND name <> '' GROUP BY lower(name)),
item_lookup AS (
  SELECT name AS k, arg_max(id, ord) AS id FROM integration_items
  WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL AND name <> '' GROUP BY name),
enriched AS (
  SELECT p.*, x.customer_id, e.id AS event_to_track, i.id AS integration_item_id
  FROM price_rows p LEFT JOIN crosswalk x ON x.tenant_id = p.tenant_id
  LEFT JOIN event_lookup e ON e.k = lower(p.sku_name) LEFT JOIN item_lookup i ON i.k = p.sku_name),
formatted_terms AS (
  SELECT 0 AS stage, ord AS term_ord, customer_id, tenant_id, contract_name,
         {_contract_key('contract_name')} AS contract_key, sku_name AS name, {_rate_text('net_rate')} AS amount_1,
         coalesce(net_terms, '') AS net_payment_terms, coalesce(event_to_track, '') AS event_to_track,
         coalesce(integration_item_id, '') AS integration_item_id, true AS is_recurring, {_DATES}
  FROM enriched),
terms_with_usage AS (
  SELECT * FROM formatted_terms t WHERE EXISTS (
    SELECT 1 FROM preagg p WHERE p.tenant_id = t.tenant_id AND p.sku_key = lower(t.name)
      AND p.contract_key = t.contract_key)),
support_rows AS (
  SELECT ord, tenant_id,
    CAST(CASE WHEN n > 1 THEN CAST(n AS DECIMAL(18,10)) * 0.01 ELSE n END AS DECIMAL(9,6)) AS pct,
    coalesce(contains(support_pct, '%') AND n > 0 AND n <= 1, false) AS ambiguous
  FROM (SELECT ord, {_tenant_key('tenant_id')} AS tenant_id, support_pct,
               {_number("replace(support_pct, '%', '')", 'DECIMAL(38,10)')} AS n FROM support_roster)
  WHERE tenant_id IS NOT NULL),
prepaid_tenants AS (
  SELECT {_tenant_key('tenant_id')} AS tenant_id, min(ord) AS first_ord FROM prepaid_roster
  WHERE {_tenant_key('tenant_id')} IS NOT NULL GROUP BY 1),
tenant_owner AS (
  SELECT tenant_id, first(customer_id ORDER BY term_ord) AS customer_id FROM terms_with_usage GROUP BY tenant_id),
customer_first AS (
  SELECT customer_id, first(contract_name ORDER BY term_ord) AS contract_name,
         first(contract_key ORDER BY term_ord) AS contract_key,
         first(net_payment_terms ORDER BY term_ord) AS net_payment_terms
  FROM terms_with_usage WHERE customer_id IS NOT NULL GROUP BY customer_id),
support_terms AS (
  SELECT 1 AS stage, r.term_ord, o.customer_id, r.tenant_id, c.contract_name, c.contract_key,
         'Enterprise Support' AS name, '1' AS amount_1, c.net_payment_terms,
         coalesce((SELECT arg_max(id, ord) FROM event_types WHERE id IS NOT NULL AND id <> ''
                   AND name IS NOT NULL AND lower(name) = 'enterprise support'), '') AS event_to_track,
         '' AS integration_item_id, false AS is_recurring, {_DATES}
  FROM (SELECT tenant_id, min(ord) AS term_ord FROM support_rows GROUP BY tenant_id) r
  JOIN tenant_owner o USING (tenant_id) JOIN customer_first c ON c.customer_id = o.customer_id),
prepaid_terms AS (
  SELECT 2 AS stage, r.first_ord AS term_ord, o.customer_id, r.tenant_id, c.contract_name, c.contract_key,
         'Prepaid' AS name, '-1' AS amount_1, c.net_payment_terms,
         coalesce((SELECT first(id ORDER BY ord) FROM event_types WHERE lower(name) = 'prepaid'), '') AS event_to_track,
         '' AS integration_item_id, true AS is_recurring, {_DATES}
  FROM prepaid_tenants r JOIN tenant_owner o USING (tenant_id) JOIN customer_first c ON c.customer_id = o.customer_id),
run_terms AS (
  SELECT {_TERM_COLS} FROM terms_with_usage UNION ALL SELECT {_TERM_COLS} FROM support_terms
  UNION ALL SELECT {_TERM_COLS} FROM prepaid_terms),
classified AS (
  SELECT *, CASE WHEN contains(name, 'Enterprise Support') AND amount_1 = '1' THEN 'placeholder'
                 WHEN contains(name, 'Enterprise Support') THEN 'support'
                 WHEN contains(name, 'Prepaid') THEN 'prepaid' ELSE 'metered' END AS kind
  FROM run_terms WHERE customer_id IS NOT NULL AND customer_id <> '' AND name IS NOT NULL AND name <> ''),
rollup AS (
  SELECT x.customer_id, p.sku_key, p.contract_key, p.tenant_name, CAST(sum(p.meter) AS DECIMAL(20,6)) AS meter,
         min(p.first_ord) AS first_ord, sum(p.rows) AS rows
  FROM preagg p JOIN crosswalk x USING (tenant_id) GROUP BY x.customer_id, p.sku_key, p.contract_key, p.tenant_name),
split_keys AS (
  SELECT tenant_id, tenant_name,
         CASE WHEN n = 0 THEN '' ELSE CAST(n AS VARCHAR) END AS invoice
  FROM (SELECT tenant_id, tenant_name, row_number() OVER (PARTITION BY tenant_id ORDER BY first_ord) - 1 AS n
        FROM (SELECT tenant_id, tenant_name, min(first_ord) AS first_ord FROM preagg
              WHERE tenant_id IN (SELECT tenant_id FROM crosswalk) GROUP BY tenant_id, tenant_name))),
last_metered AS (
  SELECT customer_id, sku_key, contract_key, name, event_to_track FROM (
    SELECT customer_id, lower(name) AS sku_key, contract_key, name, event_to_track,
           row_number() OVER (PARTITION BY customer_id, lower(name), contract_key
                              ORDER BY stage DESC, term_ord DESC) AS rn
    FROM classified WHERE kind = 'metered') WHERE rn = 1),
metered AS (
  SELECT r.sku_key, r.contract_key, r.tenant_name, r.first_ord, r.customer_id, m.event_to_track AS event_type_id,
         m.name AS event_type_name, {RUN_DATE} AS datetime, r.meter AS value, '' AS differentiator,
         coalesce(s.invoice, '1') AS invoice
  FROM rollup r JOIN last_metered m ON m.customer_id = r.customer_id AND m.sku_key = r.sku_key
                                    AND m.contract_key = r.contract_key
  LEFT JOIN primary_tenant pt ON pt.customer_id = r.customer_id
  LEFT JOIN split_keys s ON s.tenant_id = pt.tenant_id AND s.tenant_name IS NOT DISTINCT FROM r.tenant_name),
first_rate AS (
  SELECT customer_id, name, {_rate('amount_1')} AS rate FROM (
    SELECT customer_id, name, amount_1,
           row_number() OVER (PARTITION BY customer_id, name ORDER BY stage, term_ord) AS rn FROM classified)
  WHERE rn = 1),
rated AS (
  SELECT m.customer_id, m.sku_key, m.contract_key, m.tenant_name, m.value,
         CAST(coalesce(f.rate, 0) AS DECIMAL(16,4)) AS rate,
         CAST(m.value * coalesce(f.rate, 0) AS DECIMAL(38,10)) AS amount
  FROM metered m LEFT JOIN first_rate f ON f.customer_id = m.customer_id AND f.name = m.event_type_name),
contract_keys AS (
  SELECT customer_id, contract_key, first(invoice ORDER BY first_ord) AS invoice FROM metered
  GROUP BY customer_id, contract_key),
metered_totals AS (SELECT customer_id, sum(amount) AS metered_total FROM rated GROUP BY customer_id),
customer_pct AS (
  SELECT x.customer_id, first(s.pct ORDER BY s.ord DESC) AS pct FROM support_rows s JOIN crosswalk x USING (tenant_id)
  WHERE s.pct IS NOT NULL GROUP BY x.customer_id),
surcharge AS (
  SELECT t.stage, t.term_ord, p.pct, t.customer_id, t.contract_key, t.event_to_track AS event_type_id,
         t.name AS event_type_name, {RUN_DATE} AS datetime,
         CAST(round(CAST(coalesce(mt.metered_total, 0) AS DECIMAL(28,10)) * p.pct, 2) AS DECIMAL(20,6)) AS value,
         '' AS differentiator, coalesce(k.invoice, '1') AS invoice
  FROM classified t JOIN customer_pct p ON p.customer_id = t.customer_id AND p.pct > 0
  LEFT JOIN metered_totals mt ON mt.customer_id = t.customer_id
  LEFT JOIN contract_keys k ON k.customer_id = t.customer_id AND k.contract_key = t.contract_key
  WHERE t.kind = 'support'),
rated_surcharge AS (
  SELECT s.customer_id, sum(s.value * coalesce(f.rate, 0)) AS surcharge_total
  FROM surcharge s LEFT JOIN first_rate f ON f.customer_id = s.customer_id AND f.name = s.event_type_name
  GROUP BY s.customer_id),
drawdown AS (
  SELECT t.stage, t.term_ord, t.customer_id, t.contract_key, t.event_to_track AS event_type_id,
         t.name AS event_type_name, {RUN_DATE} AS datetime,
         CAST(round(CAST(coalesce(mt.metered_total, 0) AS DECIMAL(30,10))
                    + CAST(coalesce(rs.surcharge_total, 0) AS DECIMAL(30,10)), 2) AS DECIMAL(20,6)) AS value,
         '' AS differentiator, coalesce(k.invoice, '1') AS invoice
  FROM classified t LEFT JOIN metered_totals mt ON mt.customer_id = t.customer_id
  LEFT JOIN rated_surcharge rs ON rs.customer_id = t.customer_id
  LEFT JOIN contract_keys k ON k.customer_id = t.customer_id AND k.contract_key = t.contract_key
  WHERE t.kind = 'prepaid'),
billable AS (
  SELECT customer_id, event_type_id, event_type_name, datetime, value, differentiator, invoice FROM metered
  UNION ALL
  SELECT customer_id, event_type_id, event_type_name, datetime, value, differentiator, invoice FROM surcharge
  UNION ALL
  SELECT customer_id, event_type_id, event_type_name, datetime, value, differentiator, invoice FROM drawdown),
pruned AS (
  SELECT t.* FROM run_terms t
  WHERE coalesce(contains(lower(t.name), 'enterprise support') OR contains(lower(t.name), 'prepaid'), false)
     OR EXISTS (SELECT 1 FROM billable b WHERE b.customer_id = t.customer_id
                AND lower(b.event_type_name) = lower(t.name))
     OR NOT EXISTS (SELECT 1 FROM billable)),
last_pruned AS (
  SELECT customer_id, tenant_id, contract_name FROM (
    SELECT customer_id, tenant_id, contract_name,
           row_number() OVER (PARTITION BY customer_id ORDER BY stage DESC, term_ord DESC) AS rn FROM pruned)
  WHERE rn = 1),
contract_plan AS (
  SELECT customer_id,
    CASE WHEN coalesce(tenant_id, '') = '' AND coalesce(CAST(invoice_date AS VARCHAR), '') = ''
         THEN 'Contract for Customer ' || customer_id
         ELSE coalesce(tenant_id, '') || '_' || coalesce(CAST(invoice_date AS VARCHAR), '') END AS name
  FROM (SELECT customer_id, tenant_id, invoice_date,
               row_number() OVER (PARTITION BY customer_id ORDER BY stage, term_ord) AS rn
        FROM pruned WHERE customer_id IS NOT NULL AND customer_id <> '') WHERE rn = 1),
contract_matches AS (
  SELECT p.customer_id, p.name,
         coalesce(list(c.contract_id ORDER BY c.ord) FILTER (WHERE c.contract_id IS NOT NULL),
                  CAST([] AS VARCHAR[])) AS existing_ids
  FROM contract_plan p LEFT JOIN contract_records c ON c.customer_id = p.customer_id AND c.name = p.name
  GROUP BY p.customer_id, p.name),
contract_ids AS (
  SELECT t.stage, t.term_ord, t.customer_id, coalesce(m.existing_ids[1], '') AS contract_id
  FROM pruned t LEFT JOIN contract_matches m ON m.customer_id = t.customer_id)
"""

_QUERIES = {
    "choose_contract_column": """SELECT file_name, contract_column, rows,
        CASE WHEN contract_column = 'contract' THEN n_contract ELSE n_sfdc END AS filled FROM file_choice""",
    "clean_usage": "SELECT ord, file_name, tenant_id, tenant_name, sku_key, contract_key, meter FROM clean_usage",
    "usage_preaggregate": "SELECT * FROM preagg",
    "tenant_crosswalk": "SELECT * FROM crosswalk",
    "primary_tenant": "SELECT * FROM primary_tenant",
    "resolve_usage_customers": """SELECT u.ord, u.tenant_id, x.customer_id FROM clean_usage u
        JOIN crosswalk x USING (tenant_id)""",
    "usage_rollup": "SELECT * FROM rollup",
    "invoice_split_keys": "SELECT * FROM split_keys",
    "tag_price_files": "SELECT archive, member, tenant_id, contract_name FROM tags",
    "conform_price_book": "SELECT * FROM price_rows",
    "attach_customer": "SELECT ord, tenant_id, customer_id FROM enriched",
    "attach_event_type": "SELECT ord, sku_name, event_to_track FROM enriched",
    "attach_item": "SELECT ord, sku_name, integration_item_id FROM enriched",
    "format_terms": f"SELECT {_TERM_COLS} FROM formatted_terms",
    "terms_with_usage": f"SELECT {_TERM_COLS} FROM terms_with_usage",
    "add_support_terms": f"SELECT {_TERM_COLS} FROM support_terms",
    "add_prepaid_terms": f"SELECT {_TERM_COLS} FROM prepaid_terms",
    "classify_terms": "SELECT stage, term_ord, kind FROM classified",
    "split_prepaid": """SELECT stage, term_ord, coalesce(contains(lower(name), 'prepaid'), false) AS is_prepaid
        FROM run_terms""",
    "clean_support_roster": "SELECT ord, tenant_id, pct, ambiguous FROM support_rows",
    "clean_prepaid_roster": "SELECT tenant_id, first_ord FROM prepaid_tenants",
    "metered_usage": "SELECT * FROM metered",
    "rate_usage": "SELECT * FROM rated",
    "contract_split_keys": "SELECT * FROM contract_keys",
    "support_surcharge": """SELECT stage, term_ord, pct, customer_id, event_type_id, event_type_name, datetime,
        value, differentiator, invoice FROM surcharge""",
    "prepaid_drawdown": """SELECT stage, term_ord, customer_id, event_type_id, event_type_name, datetime,
        value, differentiator, invoice FROM drawdown""",
    "billable_usage": "SELECT * FROM billable",
    "prune_terms": f"SELECT {_TERM_COLS} FROM pruned",
    "contract_plan": "SELECT * FROM contract_plan",
    "match_contracts": """SELECT customer_id, name, existing_ids, len(existing_ids) = 0 AS need_to_create
        FROM contract_matches""",
    "attach_contract_ids": "SELECT * FROM contract_ids",
    "customer_charge_totals": """
        SELECT c.customer_id, coalesce(m.n, 0) AS metered_rows,
               CAST(round(coalesce(r.amount, 0), 2) AS DECIMAL(20,2)) AS metered,
               CAST(coalesce(s.v, 0) AS DECIMAL(20,2)) AS surcharge, CAST(coalesce(d.v, 0) AS DECIMAL(20,2)) AS prepaid
        FROM (SELECT customer_id FROM metered UNION SELECT customer_id FROM surcharge
              UNION SELECT customer_id FROM drawdown) c
        LEFT JOIN (SELECT customer_id, count(*) AS n FROM metered GROUP BY 1) m USING (customer_id)
        LEFT JOIN (SELECT customer_id, sum(amount) AS amount FROM rated GROUP BY 1) r USING (customer_id)
        LEFT JOIN (SELECT customer_id, sum(value) AS v FROM surcharge GROUP BY 1) s USING (customer_id)
        LEFT JOIN (SELECT customer_id, sum(value) AS v FROM drawdown GROUP BY 1) d USING (customer_id)""",
    "invoice_preview": """
        SELECT customer_id, invoice, count(*) AS lines,
               CAST(round(sum(CASE WHEN amount > 0 THEN amount ELSE 0 END), 2) AS DECIMAL(20,2)) AS charges,
               CAST(round(sum(CASE WHEN amount < 0 THEN amount ELSE 0 END), 2) AS DECIMAL(20,2)) AS credits,
               CAST(round(sum(amount), 2) AS DECIMAL(20,2)) AS total
        FROM (SELECT b.customer_id, b.invoice, b.value * coalesce(f.rate, 0) AS amount
              FROM billable b LEFT JOIN first_rate f
                ON f.customer_id = b.customer_id AND f.name = b.event_type_name)
        GROUP BY customer_id, invoice""",
    "prepaid_by_tenant": """
        SELECT l.tenant_id, CAST(sum(b.amount) AS DECIMAL(20,2)) AS amount
        FROM (SELECT customer_id, sum(value) AS amount FROM billable
              WHERE coalesce(contains(lower(event_type_name), 'prepaid'), false) GROUP BY customer_id) b
        JOIN last_pruned l USING (customer_id) GROUP BY l.tenant_id""",
    "commit_consumption": f"""
        SELECT l.tenant_id, l.contract_name, CAST(sum(c.amount) AS DECIMAL(38,10)) AS amount
        FROM (SELECT b.customer_id, sum(b.value * coalesce(r.rate, 0)) AS amount
              FROM billable b LEFT JOIN (
                SELECT customer_id, name, {_rate('amount_1')} AS rate FROM (
                  SELECT customer_id, name, amount_1,
                         row_number() OVER (PARTITION BY customer_id, name ORDER BY stage DESC, term_ord DESC) AS rn
                  FROM pruned) WHERE rn = 1) r
                ON r.customer_id = b.customer_id AND r.name = b.event_type_name
              WHERE NOT coalesce(contains(lower(b.event_type_name), 'prepaid'), false)
              GROUP BY b.customer_id) c
        JOIN last_pruned l USING (customer_id) GROUP BY l.tenant_id, l.contract_name""",
    "coverage_gaps": """
        SELECT 'term_without_usage' AS gap, term_ord, customer_id, tenant_id, name AS sku, contract_key,
               CAST(NULL AS VARCHAR) AS tenant_name, CAST(NULL AS DECIMAL(20,6)) AS meter
        FROM formatted_terms f WHERE NOT EXISTS (SELECT 1 FROM terms_with_usage t WHERE t.term_ord = f.term_ord)
        UNION ALL
        SELECT 'usage_without_term', NULL, customer_id, NULL, sku_key, contract_key, tenant_name, meter
        FROM rollup r WHERE NOT EXISTS (
          SELECT 1 FROM metered m WHERE m.customer_id IS NOT DISTINCT FROM r.customer_id
            AND m.sku_key IS NOT DISTINCT FROM r.sku_key AND m.contract_key IS NOT DISTINCT FROM r.contract_key
            AND m.tenant_name IS NOT DISTINCT FROM r.tenant_name)""",
    "unmatched_tenants": """
        SELECT DISTINCT "input", tenant_id FROM (
          SELECT 'price_book' AS "input", tenant_id FROM price_rows
          UNION ALL SELECT 'usage', tenant_id FROM clean_usage)
        WHERE tenant_id IS NOT NULL AND tenant_id NOT IN (SELECT tenant_id FROM crosswalk)""",
    "unmatched_skus": """
        SELECT DISTINCT member, 'event_type' AS catalog, sku_name FROM enriched
        WHERE sku_name IS NOT NULL AND event_to_track IS NULL
        UNION
        SELECT DISTINCT member, 'item', sku_name FROM enriched WHERE sku_name IS NOT NULL AND integration_item_id IS NULL""",
    "price_book_manifest": """
        SELECT tenant_id, arg_max(archive, ord) AS archive, arg_max(member, ord) AS member,
               arg_max(contract_name, ord) AS contract_name
        FROM price_rows GROUP BY tenant_id""",
    "invoice_totals": """
        SELECT customer_id, contract_id, count(*) AS n, CAST(sum(coalesce(total, 0)) AS DECIMAL(20,2)) AS total
        FROM (SELECT DISTINCT * FROM invoice_records) GROUP BY customer_id, contract_id""",
    "repeated_usage_rows": """
        SELECT file_name, tenant_id, tenant_name, sku_name, meter, contract, sfdc_ref, count(*) AS copies,
               count(DISTINCT landed_at) AS landings, min(ord) AS first_ord
        FROM usage_readings GROUP BY file_name, tenant_id, tenant_name, sku_name, meter, contract, sfdc_ref
        HAVING count(*) >= 2""",
    "late_usage_files": f"""
        SELECT u.file_name, u.landed_at, count(*) AS rows, count(DISTINCT c.tenant_id) AS tenants,
               CAST(coalesce(sum(c.meter), 0) AS DECIMAL(20,6)) AS meter
        FROM usage_readings u LEFT JOIN clean_usage c ON c.ord = u.ord
        WHERE u.landed_at > {LATE_CUTOFF} GROUP BY u.file_name, u.landed_at""",
    "formula_errors": """
        SELECT c.archive, c.member, c.n, coalesce(s.skus, CAST([] AS VARCHAR[])) AS skus
        FROM (SELECT archive, member, count(*) AS n FROM price_rows
              WHERE regexp_matches(upper(net_rate), '#REF|#N/A|#VALUE|#DIV/0') GROUP BY archive, member) c
        LEFT JOIN (
          SELECT archive, member, list(sku_name ORDER BY first_ord) AS skus FROM (
            SELECT archive, member, sku_name, first_ord,
                   row_number() OVER (PARTITION BY archive, member ORDER BY first_ord) AS rk
            FROM (SELECT archive, member, sku_name, min(ord) AS first_ord FROM price_rows
                  WHERE regexp_matches(upper(net_rate), '#REF|#N/A|#VALUE|#DIV/0') AND sku_name IS NOT NULL
                  GROUP BY archive, member, sku_name))
          WHERE rk <= 10 GROUP BY archive, member) s USING (archive, member)""",
}


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named like the input tables."""
    return {name: f"{BILLING_STEPS}\n{select}" for name, select in _QUERIES.items()}
