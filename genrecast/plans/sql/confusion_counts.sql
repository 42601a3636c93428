-- confusion_counts: DuckDB twin over the input tables registered as views.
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
),
tokens_test as (
  select song_id, genre, lyrics,
         case
           when lyrics = '' then ['']
           when regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', '') = '' then []::varchar[]
           else regexp_split_to_array(regexp_replace(lower(lyrics), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
         end as tokens
  from test
),
terms_of_test as (
  select song_id, genre, list_filter(tokens, lambda t: not list_contains({stop_words}, lower(t))) as terms
  from tokens_test
),
test_tf as (
  select song_id, term, count(*) as tf
  from (select song_id, unnest(terms) as term from terms_of_test)
  group by song_id, term
),
classes as (select genre, count(*) as rows_c from train group by genre),
n_total as (select count(*) as n from train),
k_total as (select count(*) as k from classes),
class_terms as (
  select t.genre, f.term, sum(f.tf) as n_cw
  from train_tf f join train t using (song_id)
  group by t.genre, f.term
),
vocab as (select count(distinct term) as v from class_terms),
class_tokens as (select genre, sum(n_cw) as t_c from class_terms group by genre),
known_test as (select * from test where genre in (select genre from classes)),
doc_terms as (
  select f.song_id, f.term, f.tf from test_tf f
  where f.song_id in (select song_id from known_test) and f.term in (select term from class_terms)
),
scores as (
  select d.song_id, c.genre,
         ln((c.rows_c + 1.0) / ((select n from n_total) + (select k from k_total)))
         + coalesce(sum(dt.tf * ln((coalesce(ct.n_cw, 0) + 1.0) / (coalesce(tok.t_c, 0) + (select v from vocab)))), 0.0) as score
  from known_test d
  cross join classes c
  left join class_tokens tok on tok.genre = c.genre
  left join doc_terms dt on dt.song_id = d.song_id
  left join class_terms ct on ct.genre = c.genre and ct.term = dt.term
  group by d.song_id, c.genre, c.rows_c
),
nb_pred as (
  select k.song_id, k.genre, s.genre as prediction
  from known_test k
  join (
    select song_id, genre, row_number() over (partition by song_id order by score desc, genre) as rn
    from scores
  ) s on s.song_id = k.song_id and s.rn = 1
)
select genre, prediction, count(*) as n from nb_pred group by genre, prediction
