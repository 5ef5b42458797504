"""DataFrame-to-DataFrame operators; order-sensitive ones run as bucketed ordered scans."""
