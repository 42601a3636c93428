-- preview_songs: DuckDB twin over the input tables registered as views.
select song_id, artist_name, genre, release_year from songs order by song_id limit 5
