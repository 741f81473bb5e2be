SELECT partition_no, msg_offset, msg_value FROM score_messages WHERE topic = 'sentiment'
