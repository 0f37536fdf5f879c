SELECT node_id, pubkey, ip, tcp_port, udp_port, user_agent_raw, score,
       if(is_connectable, 'Y', 'N') AS is_connectable,
       strftime(make_timestamp(last_connected * 1000000), '%Y-%m-%d %H:%M:%S') AS nw_last_connected,
       strftime(make_timestamp(last_updated * 1000000), '%Y-%m-%d %H:%M:%S') AS nw_last_updated,
       user_agent.name AS user_agent_name, user_agent.version AS user_agent_version, user_agent.os AS user_agent_os,
       geo_location.asn.name AS geo_location_name, geo_location.asn.domain AS geo_location_domain,
       geo_location.asn.type AS geo_location_type, geo_location.country AS geo_location_country,
       geo_location.state AS geo_location_state, geo_location.city AS geo_location_city,
       geo_location.latitude AS geo_location_latitude, geo_location.longitude AS geo_location_longitude,
       if(sync.status, 'Y', 'N') AS sync_status,
       TIMESTAMPTZ '2022-11-15 00:00:00+00' AS last_updated,
       peers.last_updated AS updated_second, exported_at
FROM peers
