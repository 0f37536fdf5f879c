SELECT ip, asn, asn_name FROM ${peer_networks}
