-- dedupe_requests: DuckDB twin over the input tables registered as views.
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
select request_id, client_id, channel, sent_at, first_arrived_at, lyrics, n_deliveries from first_rows
