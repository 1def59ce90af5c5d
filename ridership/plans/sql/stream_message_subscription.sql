SELECT msg_id, published_at, body FROM mq_messages WHERE exchange = 'ops_events' AND routing_key = 'error'
