-- unseen_genre_rows: DuckDB twin over the input tables registered as views.
with clean as (
  select distinct song_id, genre, lyrics
  from songs
  where lyrics is not null and genre is not null
),
split as (
  select song_id, genre,
         cast(cast(('0x' || substr(md5(cast(song_id as varchar)), 1, 8)) as ubigint) % 100 as integer) as bucket
  from clean
)
select song_id, genre from split
where bucket >= 80 and genre not in (select genre from split where bucket < 80)
