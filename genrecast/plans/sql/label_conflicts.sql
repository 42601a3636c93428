-- label_conflicts: DuckDB twin over the input tables registered as views.
with clean as (
  select distinct song_id, genre, lyrics
  from songs
  where lyrics is not null and genre is not null
)
select lyrics, list_sort(list(distinct genre)) as genres, count(*) as n_records
from clean group by lyrics having count(distinct genre) >= 2
