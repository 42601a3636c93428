-- remove_stop_words: DuckDB twin over the input tables registered as views.
with clean as (
  select distinct song_id, genre, lyrics
  from songs
  where lyrics is not null and genre is not null
),
tokens_clean as (
  select song_id, genre, lyrics,
         case
           when lyrics = '' then ['']
           when regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', '') = '' then []::varchar[]
           else regexp_split_to_array(regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         end as tokens
  from clean
),
terms_of_clean as (
  select song_id, genre, list_filter(tokens, lambda t: not list_contains({stop_words}, lower(t))) as terms
  from tokens_clean
)
select song_id, terms from terms_of_clean
