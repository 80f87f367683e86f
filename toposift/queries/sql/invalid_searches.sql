SELECT request_id, pattern AS req_name FROM searches WHERE NOT valid
