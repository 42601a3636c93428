-- cleaned_count: DuckDB twin over the input tables registered as views.
with d as (select distinct song_id, artist_name, track_name, release_year, genre, lyrics from songs)
select (select count(*) from songs) as n_raw,
       count(*) as n_distinct,
       count(*) filter (where lyrics is not null and genre is not null) as n_clean
from d
