-- class_avg_length: DuckDB twin over the input tables registered as views.
with clean as (
  select distinct song_id, genre, lyrics
  from songs
  where lyrics is not null and genre is not null
),
split as (
  select song_id, genre, lyrics,
         cast(cast(('0x' || substr(md5(cast(song_id as varchar)), 1, 8)) as ubigint) % 100 as integer) as bucket
  from clean
),
train as (select song_id, genre, lyrics from split where bucket < 80),
test as (select song_id, genre, lyrics from split where bucket >= 80)
select genre, avg(length(lyrics)) as avg_length from train group by genre
