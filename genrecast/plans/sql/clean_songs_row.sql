-- clean_songs_row: DuckDB twin over the input tables registered as views.
with clean as (
  select distinct song_id, genre, lyrics
  from songs
  where lyrics is not null and genre is not null
)
select song_id, genre, lyrics from clean
