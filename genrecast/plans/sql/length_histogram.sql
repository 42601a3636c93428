-- length_histogram: DuckDB twin over the input tables registered as views.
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
test as (select song_id, genre, lyrics from split where bucket >= 80),
lens as (select length(lyrics)::bigint as len from train),
b as (select min(len) as lo, max(len) as hi from lens),
binned as (
  select case when b.hi = b.lo then 0 else least(((len - b.lo) * 30) // (b.hi - b.lo), 29) end as bin
  from lens, b
),
bins as (select range::integer as bin from range(30))
select bins.bin,
       b.lo + bins.bin * (b.hi - b.lo) / 30.0 as bin_start,
       b.lo + (bins.bin + 1) * (b.hi - b.lo) / 30.0 as bin_end,
       (select count(*) from binned where binned.bin = bins.bin) as n
from bins, b
