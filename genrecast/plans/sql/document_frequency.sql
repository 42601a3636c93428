-- document_frequency: DuckDB twin over the input tables registered as views.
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
tokens_train as (
  select song_id, genre, lyrics,
         case
           when lyrics = '' then ['']
           when regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', '') = '' then []::varchar[]
           else regexp_split_to_array(regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         end as tokens
  from train
),
terms_of_train as (
  select song_id, genre, list_filter(tokens, lambda t: not list_contains({stop_words}, lower(t))) as terms
  from tokens_train
),
train_tf as (
  select song_id, term, count(*) as tf
  from (select song_id, unnest(terms) as term from terms_of_train)
  group by song_id, term
)
select term, count(*) as df from train_tf group by term
