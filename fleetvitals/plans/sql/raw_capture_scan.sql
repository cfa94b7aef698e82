SELECT site, snapshot, server, kind, text AS content, n_bytes FROM file_texts WHERE kind IN ('crs', 'listener')
