SELECT ip FROM ${current_peers} WHERE ip <> ALL (SELECT ip FROM client_lookups)
