-- validate_songs: DuckDB twin over the input tables registered as views.
with recs as (select distinct song_id, genre, lyrics from songs),
checked as (
  select song_id,
         list_filter([
           case when lyrics is null then 'null_lyrics' end,
           case when lyrics is not null and length(regexp_replace(lyrics, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 0 then 'blank_lyrics' end,
           case when lyrics is not null and length(regexp_replace(lyrics, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) between 1 and 9 then 'short_lyrics' end,
           case when genre is null then 'null_genre' end,
           case when genre is not null and genre not in (select genre from genres) then 'unknown_genre' end
         ], lambda x: x is not null) as issues
  from recs
)
select song_id, issues from checked where len(issues) > 0
