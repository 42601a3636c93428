-- validate_requests: DuckDB twin over the input tables registered as views.
with first_req as (
  select request_id,
         min(arrived_at) as first_arrived_at,
         count(*) as n_deliveries
  from scoring_requests group by request_id
),
first_rows as (
  select distinct r.request_id, r.client_id, r.channel, r.sent_at, f.first_arrived_at, r.lyrics, f.n_deliveries
  from scoring_requests r join first_req f
    on r.request_id = f.request_id and r.arrived_at = f.first_arrived_at
)
select request_id,
       case when lyrics is null then null else length(regexp_replace(lyrics, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) end::integer as trimmed_length,
       coalesce(lyrics is not null and length(regexp_replace(lyrics, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 10, false) as is_valid
from first_rows
