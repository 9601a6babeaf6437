-- Store rows that are runs, rides or virtual rides, ignoring case and trailing spaces.
SELECT * FROM activities WHERE upper(rtrim(type)) IN ('RUN', 'RIDE', 'VIRTUALRIDE')
