SELECT address, reading_time, channel, channel_value FROM channel_values
