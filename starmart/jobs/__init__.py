"""Jobs over a folder of raw tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet data set per raw source (``song_records``,
``play_log``, ``session_log``, ``arrivals``, ``port_codes``, ``state_codes``,
``country_codes``, ``airport_codes``). Every job sets the session time zone to
UTC, reads only the sources it needs and returns a lazy DataFrame, except
where a job must write tables first (loads), which it does before returning.
"""
