-- request_channel_rejects: DuckDB twin over the input tables registered as views.
with first_req as (
  select request_id, min(arrived_at) as first_arrived_at
  from scoring_requests group by request_id
),
first_rows as (
  select distinct r.request_id, r.channel, r.lyrics
  from scoring_requests r join first_req f
    on r.request_id = f.request_id and r.arrived_at = f.first_arrived_at
),
judged as (
  select channel,
         coalesce(lyrics is not null
           and length(regexp_replace(lyrics, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) >= 10, false) as is_valid
  from first_rows
)
select channel, count(*) as n_requests,
       count(*) filter (where not is_valid) as n_rejected,
       avg(case when is_valid then 0.0 else 1.0 end) as reject_share
from judged group by channel
