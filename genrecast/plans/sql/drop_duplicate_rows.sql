-- drop_duplicate_rows: DuckDB twin over the input tables registered as views.
select distinct song_id, artist_name, track_name, release_year, genre, lyrics from songs
